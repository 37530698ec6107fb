"""Per-movie and per-genre aggregates, and the four core views built on them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode

from reelfold.functions.numbers import sum_or_zero, weighted_mean
from reelfold.functions.titles import genre_pieces
from reelfold.operators.ratings import compute_rating_stats
from reelfold.schemas import SCORE_COLUMNS


def with_rating_stats(
    movies: DataFrame, valid_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add each movie's rating count, mean and standard deviation; all are null if it is unrated."""
    return movies.join(
        compute_rating_stats(valid_df, group_cols), [*group_cols, "movie_id"], "left"
    )


def mean_of_all_ratings() -> Column:
    """Aggregate per-movie means into an overall mean, weighted by rating count."""
    return weighted_mean("movielens_average_rating", "movielens_rating_count")


def genre_metrics(
    movie_metrics: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute rating count and mean per genre and release year; null years form their own group.

    Uses the per-movie aggregates, so exploding genres fans out movies rather than raw ratings.
    """
    rated_movies = movie_metrics.filter("movielens_rating_count > 0")
    movie_genres = rated_movies.withColumn("genre", explode(genre_pieces("genres")))
    return movie_genres.groupBy(*group_cols, "genre", "release_year").agg(
        F.sum("movielens_rating_count").alias("rating_count"),
        mean_of_all_ratings().alias("average_rating"),
    )


def _rating_count_aggs() -> list[Column]:
    return [
        count("movielens_rating_count").alias("rated_movie_count"),
        sum_or_zero("movielens_rating_count").alias("movielens_rating_count"),
    ]


def _vote_count_aggs() -> list[Column]:
    return [
        count("imdb_average_rating").alias("imdb_movie_count"),
        sum_or_zero("imdb_vote_count").alias("imdb_vote_count"),
    ]


def catalog_overview(movie_metrics: DataFrame) -> DataFrame:
    """Return one row of totals: movies, movies rated on each source, ratings and votes."""
    return movie_metrics.agg(
        count("*").alias("movie_count"), *_rating_count_aggs(), *_vote_count_aggs()
    )


def release_year_metrics(movie_metrics: DataFrame) -> DataFrame:
    """Compute MovieLens and IMDb counts and count-weighted means per non-null release year."""
    movies_with_year = movie_metrics.filter("release_year IS NOT NULL")
    return movies_with_year.groupBy("release_year").agg(
        *_rating_count_aggs(),
        mean_of_all_ratings().alias("movielens_average_rating"),
        *_vote_count_aggs(),
        weighted_mean("imdb_average_rating", "imdb_vote_count").alias(
            "imdb_weighted_average_rating"
        ),
    )


def movies_view(movie_metrics: DataFrame) -> DataFrame:
    """Select the per-movie columns shown on dashboards."""
    metadata_cols = (
        "movie_id",
        "title",
        "genres",
        "release_year",
        "runtime_minutes",
        "tconst",
    )
    return movie_metrics.select(*metadata_cols, *SCORE_COLUMNS)


def genres_view(genre_metrics: DataFrame) -> DataFrame:
    """Return the per-genre metrics with the average rating column prefixed by its source."""
    return genre_metrics.withColumnRenamed("average_rating", "movielens_average_rating")
