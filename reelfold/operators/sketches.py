"""Approximate non-additive metrics using mergeable sketches."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from reelfold.functions.titles import distinct_genres
from reelfold.operators.reshape import union_labelled

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_HLL_REGISTER_BITS = 14

# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

# The count error of a frequent-items sketch with m slots is at most this factor times n / m.
_FREQUENT_ITEMS_ERROR = 3.5


def approx_distinct_raters(fact_ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count ratings and estimate distinct users per genre and `rating_year` (null for all years).

    Ratings are pre-aggregated into user sketches per movie and year to shrink the catalog join.
    """
    per_movie = fact_ratings.groupBy("movie_id", "rating_year").agg(
        count("*").alias("rating_count"),
        hll_sketch_agg("user_id", _HLL_REGISTER_BITS).alias("users"),
    )
    merge_aggs = (
        F.sum("rating_count").alias("rating_count"),
        hll_union_agg("users").alias("users"),
    )
    per_year = (
        per_movie.join(movies.select("movie_id", "genres"), "movie_id")
        .withColumn("genre", explode(distinct_genres("genres")))
        .groupBy("genre", "rating_year")
        .agg(*merge_aggs)
    )
    grouped = per_year.groupingSets(
        [["genre", "rating_year"], ["genre"]], "genre", "rating_year"
    )
    # A sketch's running estimate depends on input order. A self-union uses only the registers,
    # which makes the estimate deterministic for a given set of users.
    estimate = hll_sketch_estimate(hll_union("users", "users"))
    return grouped.agg(*merge_aggs).withColumn("approx_users", estimate).drop("users")


def approx_support_quantiles(
    valid_ratings: DataFrame,
    title_ratings: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of ratings per movie, ratings per user and votes per title."""
    populations = {
        "ratings_per_movie": valid_ratings.groupBy("movie_id").count().select("count"),
        "ratings_per_user": valid_ratings.groupBy("user_id").count().select("count"),
        "votes_per_title": title_ratings.selectExpr("num_votes AS count").dropna(),
    }
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = (
        union_labelled("population", populations)
        .groupBy("population")
        .agg(
            count("*").alias("value_count"),
            percentile_approx("count", probabilities, _QUANTILE_ACCURACY).alias(
                "approx_value"
            ),
        )
        .withColumn("percentile", lit(list(percentiles)))
    )
    exploded = quantiles.select(
        "population", "value_count", inline(arrays_zip("percentile", "approx_value"))
    )
    return exploded.select("population", "percentile", "value_count", "approx_value")


def approx_heavy_movies(
    fact_ratings: DataFrame, min_share: float = 0.01, tolerance: float = 0.002
) -> DataFrame:
    """Find heavy hitters: movies with at least `min_share` of a year's ratings.

    There are no false negatives, and no movie below `min_share - tolerance` is returned. The count
    error is less than `tolerance` times the year's rating count. One sketch is built per year, and
    only sketches are shuffled, regardless of the number of movies.
    """
    cutoff = min_share - tolerance / 2
    k = ceil(1 / (min_share - tolerance))
    max_items_tracked = max(k, ceil(_FREQUENT_ITEMS_ERROR / (tolerance / 2)))
    per_year = fact_ratings.groupBy("rating_year").agg(
        count("*").alias("year_ratings"),
        expr(f"approx_top_k(movie_id, {k}, {max_items_tracked})").alias("leaders"),
    )
    candidates = per_year.select(
        "*", inline("leaders").alias("movie_id", "approx_ratings")
    )
    heavy_hitters = candidates.filter(
        col("approx_ratings") >= col("year_ratings") * cutoff
    )
    return heavy_hitters.select(
        "rating_year", "movie_id", "year_ratings", "approx_ratings"
    )
