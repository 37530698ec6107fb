"""Validation and per-movie aggregation of the rating log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    isnotnull,
    isnull,
    stddev_samp,
    try_divide,
)

from reelfold.functions.text import first_matching_label
from reelfold.functions.times import instant, utc_year
from reelfold.operators.reshape import unpivot_summary

LOWEST_RATING, HIGHEST_RATING = 0.5, 5.0


def is_valid(
    min_rating: float = LOWEST_RATING, max_rating: float = HIGHEST_RATING
) -> Column:
    """Return a predicate requiring user and movie IDs, an in-range rating and a timestamp > 0."""
    return (
        isnotnull("user_id")
        & isnotnull("movie_id")
        & col("rating").between(min_rating, max_rating)
        & (col("rating_timestamp") > 0)
    )


def valid_ratings(
    ratings: DataFrame,
    min_rating: float = LOWEST_RATING,
    max_rating: float = HIGHEST_RATING,
) -> DataFrame:
    """Filter to valid ratings, keeping duplicates, unknown movies and values between half stars."""
    return ratings.filter(is_valid(min_rating, max_rating))


def fact_ratings(ratings: DataFrame) -> DataFrame:
    """Return the valid ratings with a `rated_at` timestamp and its UTC `rating_year`."""
    epoch_seconds = col("rating_timestamp")
    return valid_ratings(ratings).withColumns(
        {"rated_at": instant(epoch_seconds), "rating_year": utc_year(epoch_seconds)}
    )


def _reject_rules() -> dict[str, Column]:
    return {
        "missing_user": isnull("user_id"),
        "missing_movie": isnull("movie_id"),
        "missing_rating": isnull("rating"),
        "rating_out_of_range": ~col("rating").between(LOWEST_RATING, HIGHEST_RATING),
        "missing_timestamp": isnull("rating_timestamp"),
        "bad_timestamp": col("rating_timestamp") <= 0,
    }


def rejected_ratings(ratings: DataFrame) -> DataFrame:
    """Return the invalid ratings unchanged, adding the first matching reject `reason`."""
    labelled = ratings.withColumn(
        "reason", first_matching_label(_reject_rules(), "valid")
    )
    return labelled.filter("reason != 'valid'")


def compute_reject_reason_shares(
    ratings: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    """Compute `row_count` and `share` for each reject `reason` and for the valid rows."""
    reasons = list(_reject_rules())
    counts = rejected_df.agg(
        F.count("*").alias("rejected"),
        *(count_if(col("reason") == reason).alias(reason) for reason in reasons),
    ).withColumn("all_rows", ratings.agg(F.count("*")).scalar())
    row_counts = {reason: col(reason) for reason in reasons}
    row_counts["valid"] = col("all_rows") - col("rejected")
    row_specs = {
        reason: {"row_count": count, "share": try_divide(count, "all_rows")}
        for reason, count in row_counts.items()
    }
    return unpivot_summary(counts, "reason", row_specs)


def compute_rating_stats(
    valid_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean and sample standard deviation of each movie's ratings.

    Map-side partial aggregation means even a heavily rated movie shuffles only one row per task.
    """
    return valid_df.groupBy(*group_cols, "movie_id").agg(
        F.count("*").alias("movielens_rating_count"),
        avg("rating").alias("movielens_average_rating"),
        stddev_samp("rating").alias("movielens_rating_stddev"),
    )
