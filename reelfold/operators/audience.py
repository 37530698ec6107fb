"""Rating reports: yearly activity, per-movie distributions and per-user statistics."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    row_number,
)

from reelfold.functions.times import instant
from reelfold.operators.joins import lookup_join
from reelfold.storage.scratch import materialize

_HALF_STAR_BUCKETS = range(1, 11)

# A power of two, so a rating's bucket is computed without floating-point rounding error.
_BUCKETS_PER_STAR = 1024


def rating_year_activity(fact_ratings: DataFrame) -> DataFrame:
    """Aggregate ratings, users, movies and first-time users by rating year."""
    # Deduplication limits each user to one row per calendar year, regardless of rating volume.
    user_years = fact_ratings.select("user_id", "rating_year").distinct()
    is_first_year = (
        row_number().over(Window.partitionBy("user_id").orderBy("rating_year")) == 1
    )
    users = user_years.select("rating_year", "user_id", is_first_year.alias("is_first"))
    movies = fact_ratings.groupBy("rating_year", "movie_id").agg(
        count("*").alias("ratings"), F.sum("rating").alias("stars")
    )
    combined = users.unionByName(movies, allowMissingColumns=True)
    return combined.groupBy("rating_year").agg(
        F.sum("ratings").alias("rating_count"),
        (F.sum("stars") / F.sum("ratings")).alias("average_rating"),
        count("user_id").alias("user_count"),
        count("movie_id").alias("movie_count"),
        count_if("is_first").alias("new_user_count"),
    )


def compute_rating_distribution(ratings: DataFrame) -> DataFrame:
    """Compute each movie's half-star histogram and exact median.

    Ratings may take any value, so the median is computed in two steps: cumulative counts over
    narrow buckets locate the median bucket, then only that bucket's distinct values are sorted.
    """
    value_counts = ratings.groupBy("movie_id", "rating").agg(count("*").alias("copies"))
    value_counts = materialize(
        value_counts.withColumn("band", floor(col("rating") * _BUCKETS_PER_STAR))
    )
    bucket_counts = value_counts.groupBy("movie_id", "band").agg(
        F.sum("copies").alias("copies")
    )

    movie_window = Window.partitionBy("movie_id")
    bins = [
        F.sum(
            expr(f"IF(band div {_BUCKETS_PER_STAR // 2} = {half_stars}, copies, 0)")
        ).over(movie_window)
        for half_stars in _HALF_STAR_BUCKETS
    ]
    bucket_stats = bucket_counts.withColumns(
        {
            "rating_count": F.sum("copies").over(movie_window),
            "half_star_counts": array(*bins),
            "before": _count_preceding_ratings(movie_window.orderBy("band")),
        }
    )
    contains_median = "before < rating_count div 2 + 1 AND before + copies >= (rating_count + 1) div 2"
    median_buckets = bucket_stats.filter(contains_median).drop("copies")

    bucket_window = Window.partitionBy("movie_id", "band").orderBy("rating")
    median_values = (
        lookup_join(value_counts, median_buckets, ["movie_id", "band"], "inner")
        .withColumn("before", col("before") + _count_preceding_ratings(bucket_window))
        .filter(contains_median)
    )
    return median_values.groupBy("movie_id", "rating_count", "half_star_counts").agg(
        avg("rating").alias("median_rating")
    )


def rater_profiles(ratings: DataFrame) -> DataFrame:
    """Return each user's activity, their mean rating and the all-user mean for the same movies."""
    movie_means = materialize(
        ratings.groupBy("movie_id").agg(avg("rating").alias("movie_mean"))
    )
    # Count distinct movies separately to avoid carrying every other aggregate per user-movie pair.
    movie_counts = ratings.groupBy("user_id").agg(
        count_distinct("movie_id").alias("movie_count")
    )
    user_stats = (
        lookup_join(ratings, movie_means, ["movie_id"])
        .groupBy("user_id")
        .agg(
            count("*").alias("rating_count"),
            avg("rating").alias("average_rating"),
            avg("movie_mean").alias("crowd_average"),
            instant(F.min("rating_timestamp")).alias("first_rated_at"),
            instant(F.max("rating_timestamp")).alias("last_rated_at"),
        )
    )
    user_col, count_col, *other_cols = user_stats.columns
    return user_stats.join(movie_counts, user_col).select(
        user_col, count_col, "movie_count", *other_cols
    )


def _count_preceding_ratings(window: WindowSpec) -> Column:
    return F.sum("copies").over(window) - col("copies")
