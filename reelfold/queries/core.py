"""Queries for the cleaned core tables, their views and their data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from reelfold.operators import metrics, quality, ratings
from reelfold.operators.reshape import union_labelled
from reelfold.plans.mart import Mart
from reelfold.plans.transform import write_fact
from reelfold.sinks.parquet import write_table
from reelfold.storage.scratch import resolve_output_folder

# Expected primary key columns of each raw table.
RAW_KEYS = {
    "ratings": ["user_id", "movie_id"],
    "movies": ["movie_id"],
    "links": ["movie_id"],
    "title_basics": ["tconst"],
    "title_ratings": ["tconst"],
    "title_rating_updates": ["tconst", "snapshot_at"],
}


def fact_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    in_time_order: bool = False,
) -> DataFrame:
    """Write and return the valid ratings, partitioned by rating year."""
    folder = resolve_output_folder(spark, output_dir, "fact_ratings")
    return write_fact(Mart(spark, data_dir).fact_ratings, folder, in_time_order)


def dim_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return one row per movie with its external IDs, year, runtime and score."""
    return _write_output_table(
        Mart(spark, data_dir).dim_movies, output_dir, "dim_movies"
    )


def movie_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the movie dimension with rating count, mean and standard deviation."""
    return _write_output_table(
        Mart(spark, data_dir).movie_metrics, output_dir, "movie_metrics"
    )


def genre_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the rating count and mean per genre and release year."""
    return _write_output_table(
        Mart(spark, data_dir).genre_metrics, output_dir, "genre_metrics"
    )


def rejected_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the invalid ratings with their rejection reasons and return each reason's frequency."""
    ratings_df = Mart(spark, data_dir).raw("ratings")
    rejected_df = _write_output_table(
        ratings.rejected_ratings(ratings_df), output_dir, "rejected_ratings"
    )
    return ratings.compute_reject_reason_shares(ratings_df, rejected_df)


def catalog_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total counts of movies, ratings and external votes."""
    return metrics.catalog_overview(
        Mart(spark, data_dir).movies(scores=True, stars=True)
    )


def release_year_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the support and weighted mean of both score sources per release year."""
    return metrics.release_year_metrics(Mart(spark, data_dir).movie_metrics)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate keys in the raw tables and the movie dimension."""
    mart = Mart(spark, data_dir)
    checks = {
        name: quality.check_keys(mart.raw(name), keys)
        for name, keys in RAW_KEYS.items()
    }
    movies_df = mart.movies()
    checks["dim_movies"] = quality.check_keys(movies_df, ["movie_id"])
    checks["dim_movies_tconst"] = quality.check_keys(movies_df, ["tconst"])
    return union_labelled("check_name", checks)


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many movies and ratings go unmatched at each join leading to external scores."""
    mart = Mart(spark, data_dir)
    return quality.join_coverage(
        mart.valid_ratings, mart.movies(), mart.raw("title_ratings")
    )


def sampled_aggregate_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the movie metrics and verify a sample of 100 by recomputing them from the raw ratings.

    With `strict`, a mismatch raises `CheckFailed` so that the caller can block publishing.
    """
    movie_metrics_df = movie_metrics(spark, data_dir, output_dir)
    checks_df = quality.check_sampled_aggregates(
        movie_metrics_df, Mart(spark, data_dir).raw("ratings")
    )
    if strict:
        quality.assert_checks_passed(checks_df, "sampled aggregate check")
    return checks_df


def _write_output_table(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    return write_table(
        df, resolve_output_folder(df.sparkSession, output_dir, name), name
    )
