"""Analytical queries on users and their rating activity."""

from pyspark.sql import DataFrame, SparkSession

from reelfold.operators import audience, similarity, sketches
from reelfold.plans.mart import Mart


def rating_year_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings, active users and new users per rating year."""
    return audience.rating_year_activity(Mart(spark, data_dir).fact_ratings)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's half-star rating histogram and exact median."""
    return audience.compute_rating_distribution(Mart(spark, data_dir).valid_ratings)


def rater_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's activity and rating bias relative to overall ratings of the same movies."""
    return audience.rater_profiles(Mart(spark, data_dir).valid_ratings)


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies by audience similarity for each movie with at least 100 raters."""
    return similarity.find_similar_movies(Mart(spark, data_dir).valid_ratings)


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct raters for each genre, per year and overall."""
    mart = Mart(spark, data_dir)
    return sketches.approx_distinct_raters(mart.fact_ratings, mart.catalog)


def approx_support_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of rating and vote counts, for choosing support thresholds."""
    mart = Mart(spark, data_dir)
    return sketches.approx_support_quantiles(
        mart.valid_ratings, mart.raw("title_ratings")
    )


def approx_heavy_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy hitters (movies with at least 1% of a year's ratings) with estimated counts."""
    return sketches.approx_heavy_movies(Mart(spark, data_dir).fact_ratings)
