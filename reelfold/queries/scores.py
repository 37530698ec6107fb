"""Rankings and comparisons of MovieLens and IMDb scores."""

from pyspark.sql import DataFrame, SparkSession

from reelfold.operators import metrics, score_reports
from reelfold.operators.measures import MIN_SUPPORT
from reelfold.plans.mart import Mart
from reelfold.schemas import SCORE_COLUMNS
from reelfold.storage.scratch import materialize


def top_rated_movies(
    spark: SparkSession, data_dir: str, min_ratings: int = MIN_SUPPORT
) -> DataFrame:
    """Return the ten top-rated movies with enough ratings in both sources, with IMDb scores."""
    movies = Mart(spark, data_dir).movie_metrics
    return score_reports.top_rated_movies(movies, min_ratings=min_ratings)


def latest_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for the ten most recent release years."""
    year_metrics = metrics.release_year_metrics(Mart(spark, data_dir).movie_metrics)
    return score_reports.latest_release_years(year_metrics)


def top_genre_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten (genre, release year) pairs by rating count."""
    return score_reports.top_genre_years(
        metrics.genres_view(Mart(spark, data_dir).genre_metrics)
    )


def ten_point_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both scores per release year on a ten-point scale, omitting small-sample values."""
    year_metrics = metrics.release_year_metrics(Mart(spark, data_dir).movie_metrics)
    return score_reports.compute_ten_point_trend(year_metrics)


def genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genres by rating count and by mean rating."""
    return score_reports.genre_summary(
        metrics.genres_view(Mart(spark, data_dir).genre_metrics)
    )


def title_score_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare MovieLens and IMDb scores per title, for movies with enough ratings and votes."""
    movies = Mart(spark, data_dir).movies(scores=True, stars=True)
    return score_reports.compare_title_scores(movies)


def year_range_measures(
    spark: SparkSession, data_dir: str, first_year: int = 1990, last_year: int = 2009
) -> DataFrame:
    """Compute totals and means of the year, genre and movie views for a range of release years."""
    movie_metrics = Mart(spark, data_dir).movie_metrics
    movies = materialize(movie_metrics.select("genres", "release_year", *SCORE_COLUMNS))
    return score_reports.year_range_measures(
        metrics.catalog_overview(movies),
        metrics.release_year_metrics(movies),
        metrics.genres_view(metrics.genre_metrics(movies)),
        movies,
        first_year,
        last_year,
    )


def genre_decade_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by genre and decade, with subtotals that count each movie once."""
    return score_reports.genre_decade_totals(
        Mart(spark, data_dir).movies(years=True, stars=True)
    )


def score_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the agreement between MovieLens and IMDb scores within each genre."""
    return score_reports.score_agreement(
        Mart(spark, data_dir).movies(scores=True, stars=True)
    )
