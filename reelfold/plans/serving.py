"""Write-audit-publish: readers see either a complete, validated release or the previous one."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelfold.errors import MissingInput
from reelfold.operators import awards, entities, matching, metrics, quality
from reelfold.operators.reshape import union_labelled
from reelfold.schemas import CORE_SCHEMAS, PARTITION_COLUMNS, PUBLISHED_SCHEMAS
from reelfold.session import run_concurrently
from reelfold.sinks.catalog import (
    collect_statistics,
    create_or_replace_views,
    register_table,
)
from reelfold.sinks.parquet import read_tables, write_table
from reelfold.storage.journal import Journal

Tables = Mapping[str, DataFrame]

CORE_VIEWS: dict[str, Callable[[Tables], DataFrame]] = {
    "catalog_overview": lambda t: metrics.catalog_overview(t["movie_metrics"]),
    "release_year_metrics": lambda t: metrics.release_year_metrics(t["movie_metrics"]),
    "movies_view": lambda t: metrics.movies_view(t["movie_metrics"]),
    "genres_view": lambda t: metrics.genres_view(t["genre_metrics"]),
}
ENRICHMENT_VIEWS: dict[str, Callable[[Tables], DataFrame]] = {
    "box_office_matches": lambda t: matching.box_office_matches(
        t["gross_films"], t["movie_metrics"]
    ),
    "movie_entities": lambda t: entities.movie_entities(
        t["movie_metrics"], t["entity_films"]
    ),
    "movie_countries": lambda t: entities.movie_countries(
        t["movie_metrics"], t["entity_films"]
    ),
    "award_films": lambda t: matching.award_films(
        awards.award_counts(t["award_records"]), t["movie_metrics"]
    ),
    "award_details": lambda t: matching.award_details(
        t["award_records"], t["movie_metrics"]
    ),
}

# Primary key columns and additional NOT NULL columns for each table that has a key.
_PROVENANCE_COLUMNS = ("source_url", "snapshot_at_utc")
CONSTRAINTS = {
    "dim_movies": (["movie_id"], []),
    "movie_metrics": (["movie_id"], []),
    "gross_films": (
        ["page_id", "rank"],
        ["title", "worldwide_gross_usd", "release_year", *_PROVENANCE_COLUMNS],
    ),
    "entity_films": (["imdb_id", "wikidata_id"], [*_PROVENANCE_COLUMNS]),
    "award_records": (
        ["file_id", "award_id"],
        ["ceremony_year", "category", "won", *_PROVENANCE_COLUMNS],
    ),
}


def build_views(tables: Tables) -> dict[str, DataFrame]:
    """Build the views that `tables` support. Enrichment views need all three enrichment tables."""
    view_builders = dict(CORE_VIEWS) if CORE_SCHEMAS.keys() <= tables.keys() else {}
    if PUBLISHED_SCHEMAS.keys() <= tables.keys():
        view_builders |= ENRICHMENT_VIEWS
    return {name: build(tables) for name, build in view_builders.items()}


class ServingArea:
    """Manages the published tables under `root`.

    Tables are written to a stage that is hidden from readers. Publishing validates them and then
    commits them atomically with a single journal entry. Previous releases remain on disk.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._journal = Journal(spark, root)

    def new_stage(self) -> str:
        return self._journal.new_id()

    def folder(self, stage: str) -> str:
        return self._journal.folder(stage)

    def stage(self, tables: Tables) -> str:
        """Write `tables` concurrently to a new stage and return its ID."""
        stage = self.new_stage()
        write_jobs = (
            partial(write_table, df, self.folder(stage), name)
            for name, df in tables.items()
        )
        run_concurrently(self.spark, *write_jobs)
        return stage

    def stage_copy(self, cleaned_dir: str, names: Iterable[str] = CORE_SCHEMAS) -> str:
        """Stage a copy of the tables in `cleaned_dir`, since a later job run may overwrite them."""
        return self.stage(read_tables(self.spark, cleaned_dir, names))

    def publish(
        self, stage: str, names: Iterable[str] = CORE_SCHEMAS
    ) -> dict[str, DataFrame]:
        """Publish the named tables from `stage`, keeping all others, and `attach` the result.

        Raises `MissingInput` or `CheckFailed` without changing anything if a table is
        missing or violates its constraints. Republishing a stage is safe.
        """
        staged_tables = read_tables(self.spark, self.folder(stage), names)
        _require_constraints(staged_tables)
        run_concurrently(
            self.spark, *(partial(self._analyze, name, stage) for name in staged_tables)
        )
        entry = self._journal.latest()
        self._journal.append(
            entry, tables=entry.get("tables", {}) | dict.fromkeys(staged_tables, stage)
        )
        for database in entry.get("databases", {}):
            self.expose(database)
        return self.attach()

    def expose(self, database: str) -> None:
        """Expose the release as `database.<name>` to every session that shares the catalog.

        Intended for SQL clients and dashboard tools, which can't call `attach`. The views are
        materialized before any name is repointed. Every later `publish` refreshes the database.
        """
        entry = self._journal.latest()
        if "tables" not in entry:
            raise MissingInput(f"nothing has been published to {self._journal.root}")
        targets = {
            name: self._register(name, stage) for name, stage in entry["tables"].items()
        }
        views = build_views(
            {name: self.spark.table(table) for name, table in targets.items()}
        )
        stage = self.stage(views)
        targets |= {
            name: self._register(name, stage, df.schema) for name, df in views.items()
        }
        create_or_replace_views(self.spark, database, targets)
        self._journal.append(
            entry, databases=entry.get("databases", {}) | {database: stage}
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the current release. Later publishes don't affect the returned DataFrames."""
        stage_by_table = self._journal.latest().get("tables", {})
        return {
            name: self.spark.table(self._register(name, stage))
            for name, stage in stage_by_table.items()
        }

    def table(self, name: str) -> DataFrame:
        tables = self.tables()
        if name not in tables:
            raise MissingInput(f"{name} has not been published to {self._journal.root}")
        return tables[name]

    def attach(self) -> dict[str, DataFrame]:
        """Register the current tables and views as temp views in this session and return them."""
        tables = self.tables()
        relations = tables | build_views(tables)
        for name in (*PUBLISHED_SCHEMAS, *CORE_VIEWS, *ENRICHMENT_VIEWS):
            if name in relations:
                relations[name].createOrReplaceTempView(name)
            else:
                self.spark.catalog.dropTempView(name)
        return relations

    def unserved_stages(self) -> list[str]:
        """Return the stages not referenced by the current release or any exposed database."""
        entry = self._journal.latest()
        active_stages = {
            *entry.get("tables", {}).values(),
            *entry.get("databases", {}).values(),
        }
        return [
            stage for stage in self._journal.data_ids() if stage not in active_stages
        ]

    def _register(self, name: str, stage: str, schema: StructType | None = None) -> str:
        table = f"{name}_{stage}"
        path = f"{self.folder(stage)}/{name}"
        partition_columns = PARTITION_COLUMNS.get(name, ())
        register_table(
            self.spark,
            table,
            path,
            schema or PUBLISHED_SCHEMAS[name],
            partition_columns,
        )
        return table

    def _analyze(self, name: str, stage: str) -> None:
        collect_statistics(self.spark, self._register(name, stage))


def relation_sizes(relations: Tables) -> DataFrame:
    """Return the `kind` ("table" or "view") and `row_count` of each published `relation`."""
    row_counts = {
        name: union_labelled(
            "kind",
            {"table" if name in PUBLISHED_SCHEMAS else "view": quality.row_count(df)},
        )
        for name, df in relations.items()
    }
    return union_labelled("relation", row_counts)


def _require_constraints(tables: Tables) -> None:
    checks = {
        name: quality.check_keys(df, *CONSTRAINTS[name])
        for name, df in tables.items()
        if name in CONSTRAINTS
    }
    if checks:
        quality.assert_checks_passed(union_labelled("table", checks), "key check")
