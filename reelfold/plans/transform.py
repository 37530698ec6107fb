"""Main batch job: build the fact, dimension and two aggregate tables from five raw tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, spark_partition_id

from reelfold.functions.times import instant, utc_year
from reelfold.functions.titles import canonical_id
from reelfold.operators import catalog, metrics, quality, ratings
from reelfold.schemas import CORE_SCHEMAS
from reelfold.session import run_concurrently
from reelfold.sinks.parquet import write_table
from reelfold.sinks.reports import read_report, write_dated_report
from reelfold.sources.delimited import FILE_NAMES, read_source_files, read_titles_by_id
from reelfold.sources.tables import read_raw, require_raw
from reelfold.storage.scratch import materialize

CORE_INPUTS = ("ratings", "movies", "links", "title_basics", "title_ratings")

# Below this average row count per file, compacting the fact table's output is worth a shuffle.
SMALL_FILE_ROWS = 100_000

REPORT_NAME = "quality_report"
_REPORT_COUNTS = (
    *("raw_rating_rows", "valid_rating_rows", "rejected_rating_rows"),
    *(
        "movie_rows",
        "movies_with_imdb_rating",
        "movie_metric_rows",
        "genre_metric_rows",
    ),
)


def read_core_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the five raw tables from `data_dir`; raise `MissingInput` if any is missing."""
    require_raw(spark, data_dir, CORE_INPUTS)
    return {name: read_raw(spark, data_dir, name) for name in CORE_INPUTS}


def plan_core_tables(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the four core tables for one-off use.

    Only the movie metrics are materialized, because three of the tables derive from them.
    """
    fact = ratings.fact_ratings(raw["ratings"])
    movie_metrics_df = materialize(
        metrics.with_rating_stats(_build_movie_dimension(raw), fact)
    )
    return {
        "fact_ratings": fact,
        "dim_movies": movie_metrics_df.select(*CORE_SCHEMAS["dim_movies"].names),
        "movie_metrics": movie_metrics_df,
        "genre_metrics": metrics.genre_metrics(movie_metrics_df),
    }


def repartition_fact(fact: DataFrame) -> DataFrame:
    """Rebalance `fact` by rating year if writing it could produce small files.

    Each write task creates one file per year in its partition, so co-locating rows by year
    yields fewer, larger files.
    """
    if not _may_write_small_files(fact):
        return fact
    # `rated_at` is derived from the timestamp, so recompute it instead of shuffling it.
    rebalanced_df = fact.drop("rated_at").hint("rebalance", "rating_year")
    rated_at = instant(col("rating_timestamp"))
    return rebalanced_df.withColumn("rated_at", rated_at).select(*fact.columns)


def write_fact(fact: DataFrame, folder: str, in_time_order: bool = False) -> DataFrame:
    """Overwrite the fact table in `folder` and return the written table.

    Set `in_time_order` to skip `repartition_fact` for ratings known to be roughly sorted by time.
    """
    return write_table(
        fact if in_time_order else repartition_fact(fact), folder, "fact_ratings"
    )


def write_core_tables(
    raw: Mapping[str, DataFrame],
    folder: str,
    scope: Sequence[str] = (),
    in_time_order: bool = False,
    reuse: Mapping[str, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the four core tables in `folder` and return the written tables.

    Downstream tables read the written upstream tables, so each raw input feeds only one write.
    `in_time_order` is forwarded to `write_fact`. `reuse` holds tables already built from the same
    inputs in another directory; these are copied instead of rebuilt. For the fact table, prefer a
    plan from `repartition_fact`: reading stored files may give each task more rows to sort.
    """
    reuse = reuse or {}

    def write_or_copy(name: str, df: DataFrame) -> DataFrame:
        return write_table(reuse.get(name, df), folder, name)

    valid_df = reuse.get("fact_ratings", ratings.fact_ratings(raw["ratings"]))
    skip_repartition = in_time_order or "fact_ratings" in reuse
    fact, dimension = run_concurrently(
        valid_df.sparkSession,
        lambda: write_fact(valid_df, folder, skip_repartition),
        lambda: write_or_copy("dim_movies", _build_movie_dimension(raw, scope)),
    )
    movie_metrics_df = write_or_copy(
        "movie_metrics", metrics.with_rating_stats(dimension, fact, scope)
    )
    genre_metrics_df = write_or_copy(
        "genre_metrics", metrics.genre_metrics(movie_metrics_df, scope)
    )
    return {
        "fact_ratings": fact,
        "dim_movies": dimension,
        "movie_metrics": movie_metrics_df,
        "genre_metrics": genre_metrics_df,
    }


def transform(
    raw: Mapping[str, DataFrame], folder: str, source: str, in_time_order: bool = False
) -> DataFrame:
    """Write the core tables and their quality report, labelled `source`; return the report.

    Raw and valid rating counts are collected as observed metrics during the fact table write.
    """
    ratings_df = raw["ratings"]
    if not in_time_order and _may_write_small_files(ratings.fact_ratings(ratings_df)):
        # An observation upstream of a shuffle would double-count rows recomputed after executor
        # loss, so rebalance all ratings, including invalid ones, before observing them.
        with_year_df = ratings_df.withColumn(
            "rating_year", utc_year(col("rating_timestamp"))
        )
        ratings_df = with_year_df.hint("rebalance", "rating_year").drop("rating_year")
    observation = Observation()
    count_exprs = count("*").alias("raw"), count_if(ratings.is_valid()).alias("valid")
    observed_df = ratings_df.observe(observation, *count_exprs)
    tables = write_core_tables(
        {**raw, "ratings": observed_df}, folder, in_time_order=True
    )
    counts_df = quality.compute_transform_counts(
        observation.get["raw"], observation.get["valid"], tables
    )
    return write_dated_report(counts_df, f"{folder}/{REPORT_NAME}", source=source)


def transform_files(
    spark: SparkSession, input_dir: str, output_dir: str, in_time_order: bool = False
) -> DataFrame:
    """Run `transform` on the CSV and gzipped TSV files in `input_dir`.

    Titles not referenced by `links` are never parsed.
    """
    raw_tables = read_source_files(spark, input_dir)
    linked_ids_df = raw_tables["links"].select(canonical_id("imdb_id").alias("tconst"))
    title_basics_path = f"{input_dir}/{FILE_NAMES['title_basics']}"
    raw_tables["title_basics"] = read_titles_by_id(
        spark, title_basics_path, linked_ids_df
    )
    return transform(raw_tables, output_dir, input_dir, in_time_order)


def read_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    schema = ", ".join(f"{name} bigint" for name in _REPORT_COUNTS)
    return read_report(spark, f"{folder}/{REPORT_NAME}", schema)


def _may_write_small_files(fact: DataFrame) -> bool:
    """Return whether the average row count per task and year is below `SMALL_FILE_ROWS`.

    Assume True for non-Parquet input, since counting would parse the text files again.
    """
    if not all(path.endswith(".parquet") for path in fact.inputFiles()):
        return True
    task_years_df = fact.select(spark_partition_id().alias("task"), "rating_year")
    avg_rows_per_file = (
        task_years_df.groupBy(*task_years_df.columns)
        .count()
        .agg(avg("count"))
        .first()[0]
    )
    return (avg_rows_per_file or 0) < SMALL_FILE_ROWS


def _build_movie_dimension(
    raw: Mapping[str, DataFrame], scope: Sequence[str] = ()
) -> DataFrame:
    return catalog.dim_movies(
        raw["movies"], raw["links"], raw["title_basics"], raw["title_ratings"], scope
    )
