"""CSV exports for downstream systems."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from reelfold.operators import charts
from reelfold.operators.reshape import union_labelled
from reelfold.session import run_concurrently
from reelfold.sinks.delimited import read_ordered_csv, write_bulk_csv, write_ordered_csv
from reelfold.storage.scratch import materialize


def export_for_bulk_load(tables: Mapping[str, DataFrame], output_dir: str) -> DataFrame:
    """Write a directory of CSV part files per table; return each export's `content_summary`."""
    spark = next(iter(tables.values())).sparkSession
    write_jobs = (
        partial(write_bulk_csv, df, f"{output_dir}/{name}")
        for name, df in tables.items()
    )
    summaries = map(content_summary, run_concurrently(spark, *write_jobs))
    return union_labelled("table_name", dict(zip(tables, summaries)))


def content_summary(table: DataFrame) -> DataFrame:
    """Count rows, null values and string characters to help detect data loss in an export."""
    null_count_exprs = [f"count_if({name} IS NULL)" for name in table.columns]
    length_exprs = [
        f"coalesce(sum(length({name})), 0)"
        for name, dtype in table.dtypes
        if dtype == "string"
    ]
    return table.selectExpr(
        "count(*) AS row_count",
        f"{' + '.join(null_count_exprs)} AS null_values",
        f"{' + '.join(length_exprs) or '0L'} AS text_characters",
    )


def export_box_office(parsed_pages: DataFrame, output_dir: str) -> DataFrame:
    """Export the accepted charts in their original row order and read the export back."""
    # Sorting scans its input twice (once to sample range bounds), so materialize to parse only once.
    films_df = materialize(charts.get_listed_films(parsed_pages))
    columns = ["page_id", "rank", "title", "worldwide_gross_usd", "release_year"]
    write_ordered_csv(films_df, output_dir, columns, order=["page_id", "listed_at"])
    return read_ordered_csv(films_df.sparkSession, output_dir)


def export_entities(entity_films: DataFrame, output_dir: str) -> DataFrame:
    """Export IMDb IDs, Wikidata IDs and countries sorted by key, and read the export back."""
    key_columns = ["imdb_id", "wikidata_id"]
    write_ordered_csv(
        entity_films, output_dir, [*key_columns, "country_of_origin"], order=key_columns
    )
    return read_ordered_csv(entity_films.sparkSession, output_dir)
