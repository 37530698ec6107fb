"""Mergeable per-movie rating moments, for incremental updates without rescanning old ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    expr,
    struct,
    var_pop,
)

from reelfold.functions.numbers import weighted_mean
from reelfold.functions.times import instant


def compute_rating_moments(valid_df: DataFrame) -> DataFrame:
    """Compute each movie's rating count, mean, sum of squared deviations and latest timestamp."""
    return valid_df.groupBy("movie_id").agg(
        count("*").alias("ratings"),
        avg("rating").alias("mean"),
        (var_pop("rating") * count("*")).alias("squared_deviations"),
        F.max("rating_timestamp").alias("last_timestamp"),
    )


def combine_moments(moments: DataFrame) -> DataFrame:
    """Merge each movie's few `compute_rating_moments` rows, one per stored partial aggregate.

    Adds the within-group and between-group squared deviations (Chan, Golub and LeVeque, 1979),
    which avoids the catastrophic cancellation of a naive sum of squares.
    """
    merged = moments.groupBy("movie_id").agg(
        F.sum("ratings").alias("ratings"),
        weighted_mean("mean", "ratings").alias("mean"),
        F.sum("squared_deviations").alias("squared_deviations"),
        F.max("last_timestamp").alias("last_timestamp"),
        collect_list(struct("ratings", "mean")).alias("parts"),
    )
    squared_deviations = aggregate(
        "parts",
        "squared_deviations",
        lambda acc, part: acc + part["ratings"] * F.pow(part["mean"] - col("mean"), 2),
    )
    return merged.withColumn("squared_deviations", squared_deviations).drop("parts")


def moments_to_stats(moments: DataFrame) -> DataFrame:
    """Derive count, mean, sample standard deviation and `last_rated_at` from merged moments."""
    return moments.select(
        "movie_id",
        col("ratings").alias("movielens_rating_count"),
        col("mean").alias("movielens_average_rating"),
        expr(
            "sqrt(try_divide(squared_deviations, ratings - 1)) AS movielens_rating_stddev"
        ),
        instant(col("last_timestamp")).alias("last_rated_at"),
    )
