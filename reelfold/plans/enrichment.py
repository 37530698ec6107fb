"""Import box office, entity and award data from stored snapshots and publish it together."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from reelfold.errors import MissingInput
from reelfold.operators import awards, charts, entities, lookups, quality
from reelfold.operators.provenance import snapshot_digests
from reelfold.plans.serving import ENRICHMENT_VIEWS, ServingArea
from reelfold.schemas import ENRICHMENT_SCHEMAS
from reelfold.session import run_concurrently
from reelfold.sinks.parquet import read_tables, write_table
from reelfold.sinks.reports import write_dated_report, write_report
from reelfold.sources.tables import read_documents, read_raw, require_raw
from reelfold.storage.scratch import materialize


@dataclass(frozen=True)
class EnrichmentSource:
    """The steps that transform the raw table `snapshots` into the cleaned `table`."""

    snapshots: str
    table: str
    parse: Callable[[DataFrame], DataFrame]
    audit: Callable[[DataFrame], DataFrame]
    rows: Callable[[DataFrame], DataFrame]


SOURCES = {
    "box_office": EnrichmentSource(
        "gross_pages",
        "gross_films",
        charts.parse_pages,
        charts.page_audit,
        charts.gross_films,
    ),
    "entities": EnrichmentSource(
        "entity_responses",
        "entity_films",
        entities.parse_responses,
        entities.response_audit,
        entities.entity_films,
    ),
    "awards": EnrichmentSource(
        "award_files",
        "award_records",
        awards.parse_files,
        awards.file_audit,
        awards.award_records,
    ),
}

REPORT_NAME = "enrichment_report"


def require_snapshots(
    spark: SparkSession, data_dir: str, names: Iterable[str] = SOURCES
) -> None:
    """Raise `MissingInput` if any named source has no stored snapshot. Nothing is fetched."""
    tables = [SOURCES[name].snapshots for name in names]
    require_raw(spark, data_dir, tables)
    empty_flags = run_concurrently(
        spark, *(read_raw(spark, data_dir, table).isEmpty for table in tables)
    )
    empty_tables = [table for table, is_empty in zip(tables, empty_flags) if is_empty]
    if empty_tables:
        raise MissingInput("no stored snapshots in: " + ", ".join(empty_tables))


def import_source(
    spark: SparkSession, data_dir: str, name: str, folder: str
) -> DataFrame:
    """Overwrite one source's cleaned table in `folder` and return the written table.

    Also writes `<table>_refused`, which lists rejected snapshots with their reasons, and
    `<table>_check`, which reports whether the table is non-empty. Each snapshot is parsed only
    once for all three outputs.
    """
    source = SOURCES[name]
    parsed_df = materialize(
        source.parse(read_documents(spark, data_dir, source.snapshots))
    )
    rejected_df = source.audit(parsed_df).filter("status != 'ok'")
    cleaned_df, _ = run_concurrently(
        spark,
        partial(write_table, source.rows(parsed_df), folder, source.table),
        partial(write_report, rejected_df, f"{folder}/{source.table}_refused"),
    )
    check_df = quality.row_count(cleaned_df).selectExpr(
        "'not_empty' AS check_name", "row_count", "row_count > 0 AS passed"
    )
    write_dated_report(check_df, f"{folder}/{source.table}_check")
    return cleaned_df


def import_sources(
    spark: SparkSession, data_dir: str, folder: str, names: Iterable[str] = SOURCES
) -> None:
    """Check that all named sources have snapshots, then import them concurrently."""
    names = list(names)
    require_snapshots(spark, data_dir, names)
    run_concurrently(
        spark,
        *(partial(import_source, spark, data_dir, name, folder) for name in names),
    )


def publish_imports(
    area: ServingArea,
    stage: str,
    data_dir: str,
    report_dir: str,
    batch_size: int = lookups.MAX_BATCH_SIZE,
    strict: bool = False,
) -> DataFrame:
    """Validate and publish the three enrichment tables in `stage`, and return the report.

    If any table has no matches in the published catalog, the previous enrichment is retained and
    the report's `published` is false. With `strict`, an incomplete entity lookup also blocks
    publishing, and either failure raises `CheckFailed`. The report is written to
    `report_dir` regardless, with the lookup's batch counts and each snapshot's URL and digest.
    """
    spark = area.spark
    report_path = f"{report_dir}/{REPORT_NAME}"
    tables = read_tables(spark, area.folder(stage), ENRICHMENT_SCHEMAS)
    tables["movie_metrics"] = area.table("movie_metrics")
    match_views = ("box_office_matches", "movie_entities", "award_films")
    coverage_df = quality.compute_match_coverage(
        *(ENRICHMENT_VIEWS[view](tables) for view in match_views)
    )
    counts_df = quality.compute_enrichment_counts(
        tables["movie_metrics"], tables, coverage_df
    )
    snapshot_tables = {
        s.snapshots: read_raw(spark, data_dir, s.snapshots) for s in SOURCES.values()
    }
    digests_df = snapshot_digests(snapshot_tables, "source_url")
    lookup_ids = lookups.get_lookup_ids(tables["movie_metrics"])
    responses_df = entities.parse_responses(snapshot_tables["entity_responses"])
    counts_df, lookup_check_df, _ = run_concurrently(
        spark,
        partial(materialize, counts_df),
        lambda: materialize(
            lookups.check_lookup_completeness(lookup_ids, responses_df, batch_size)
        ),
        partial(write_report, digests_df, f"{report_path}/snapshots"),
    )
    all_sources_matched = expr(
        "least(web_matched_movies, entity_matched_movies, award_matched_movies) > 0"
    )
    batch_stats = (
        lookup_check_df.drop("matched_ids")
        .withColumnRenamed("passed", "lookup_complete")
        .first()
    )
    report_df = counts_df.withColumn(
        "published", all_sources_matched & (batch_stats.lookup_complete or not strict)
    )
    if report_df.first()["published"]:
        area.publish(stage, ENRICHMENT_SCHEMAS)
    report_df = write_dated_report(
        report_df, f"{report_path}/summary", **batch_stats.asDict()
    )
    if strict:
        quality.assert_checks_passed(
            counts_df.withColumn("passed", all_sources_matched),
            "enrichment match check",
        )
        quality.assert_checks_passed(lookup_check_df, "entity lookup check")
    return report_df


def refresh_enrichment(
    area: ServingArea,
    data_dir: str,
    work_dir: str,
    step: str = "all",
    batch_size: int = lookups.MAX_BATCH_SIZE,
    strict: bool = False,
) -> DataFrame:
    """Run one enrichment `step`: a source name, "publish", or "all".

    A source name imports that source into `work_dir` and returns its rows. "publish" publishes the
    three imports from `work_dir`, and "all" imports and publishes in one call; both return the
    report.
    """
    lookups.validate_batch_size(batch_size)
    if step in SOURCES:
        require_snapshots(area.spark, data_dir, [step])
        return import_source(area.spark, data_dir, step, work_dir)
    if step == "publish":
        require_snapshots(area.spark, data_dir)
        stage = area.stage_copy(work_dir, ENRICHMENT_SCHEMAS)
    elif step == "all":
        stage = area.new_stage()
        import_sources(area.spark, data_dir, area.folder(stage))
    else:
        raise ValueError(
            f"unknown step {step!r}; choose from {[*SOURCES, 'publish', 'all']}"
        )
    return publish_imports(area, stage, data_dir, work_dir, batch_size, strict)
