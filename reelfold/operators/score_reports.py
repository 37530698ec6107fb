"""Reports on MovieLens and IMDb scores by movie, release year and genre."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    covar_pop,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    pmod,
    stddev_pop,
    struct,
    transform,
    try_divide,
    when,
)

from reelfold.functions.numbers import (
    round_for_ranking,
    to_ten_point_scale,
    sum_or_zero,
    weighted_mean,
)
from reelfold.functions.titles import distinct_genres
from reelfold.operators import measures
from reelfold.operators.measures import (
    MIN_SUPPORT,
    filter_by_min_support,
    filter_by_release_year,
)
from reelfold.operators.metrics import mean_of_all_ratings
from reelfold.operators.ordering import top_n, with_row_number
from reelfold.operators.reshape import union_labelled
from reelfold.schemas import SCORE_COLUMNS

_STARS = "movielens_average_rating"
_SCORE = "imdb_average_rating"


def top_rated_movies(
    movies: DataFrame,
    limit: int = 10,
    min_ratings: int = MIN_SUPPORT,
    min_votes: int = MIN_SUPPORT,
) -> DataFrame:
    """Return the highest-rated movies that meet the minimum support in both sources."""
    eligible = filter_by_min_support(movies, min_ratings, min_votes).select(
        "movie_id", "title", "release_year", *SCORE_COLUMNS
    )
    return top_n(eligible, [desc(round_for_ranking(_STARS)), "movie_id"], limit)


def latest_release_years(years: DataFrame, limit: int = 10) -> DataFrame:
    return top_n(years, [desc("release_year")], limit)


def top_genre_years(genres: DataFrame, limit: int = 10) -> DataFrame:
    return top_n(genres, [desc("rating_count"), "genre", "release_year"], limit)


def compute_ten_point_trend(
    years: DataFrame, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Compute each source's ten-point score per release year, or null below `min_support`."""
    return years.groupBy("release_year").agg(
        F.sum("movielens_rating_count").alias("movielens_rating_count"),
        F.sum("imdb_vote_count").alias("imdb_vote_count"),
        measures.star_trend(min_support).alias("movielens_ten_point"),
        measures.score_trend(min_support).alias("imdb_ten_point"),
    )


def genre_summary(genres: DataFrame) -> DataFrame:
    """Aggregate each genre across all years and rank by rating count and by mean rating."""
    totals = measures.evaluate(genres, "genres_view", ["genre"])
    sort_orders = {
        "count_position": desc("rating_count"),
        "mean_position": desc(round_for_ranking(_STARS)),
    }
    for name, order in sort_orders.items():
        totals = with_row_number(totals, [order, "genre"], name)
    return totals.withColumns({name: col(name).cast("int") for name in sort_orders})


def compare_title_scores(
    movies: DataFrame, min_ratings: int = MIN_SUPPORT, min_votes: int = MIN_SUPPORT
) -> DataFrame:
    """Aggregate both scores by exact title for movies that meet the minimum support."""
    return measures.evaluate(
        filter_by_min_support(movies, min_ratings, min_votes), "movies_view", ["title"]
    )


def year_range_measures(
    overview: DataFrame,
    years: DataFrame,
    genres: DataFrame,
    movies: DataFrame,
    start_year: int,
    end_year: int,
) -> DataFrame:
    """Compute totals and means for each core view, filtered to a range of release years.

    The overview has no year to filter by, so it always covers the whole catalog.
    """
    row_count = count("*").alias("row_count")
    totals = measures.get_measure_columns("movies_view", ["rating_total", "vote_total"])
    scopes = {
        "years": filter_by_release_year(years, start_year, end_year).agg(
            row_count,
            *totals,
            mean_of_all_ratings().alias("movielens_mean"),
            weighted_mean("imdb_weighted_average_rating", "imdb_vote_count").alias(
                "imdb_mean"
            ),
        ),
        "genres": filter_by_release_year(genres, start_year, end_year).agg(
            row_count,
            F.sum("rating_count").alias("rating_total"),
            weighted_mean(_STARS, "rating_count").alias("movielens_mean"),
        ),
        "movies": filter_by_min_support(
            filter_by_release_year(movies, start_year, end_year)
        ).agg(
            row_count,
            *totals,
            *measures.get_measure_columns(
                "movies_view", ["movielens_mean", "imdb_mean"]
            ),
        ),
        "overview": overview.agg(row_count, *totals),
    }
    return union_labelled("scope", scopes)


def genre_decade_totals(movies: DataFrame) -> DataFrame:
    """Aggregate rating measures by genre and decade, counting each movie once per subtotal.

    A cube over exploded genres would count a movie once per genre in the decade and grand totals.
    Instead, each movie is exploded into its grouping keys; one aggregation covers all four grains.
    """
    year = col("release_year")
    decade = (year.cast("bigint") - pmod(year, 10)).try_cast("int")
    null_genre = lit(None).cast("string")
    null_decade = lit(None).cast("int")

    def build_group_key(grain: str, genre: Column, decade: Column) -> Column:
        return struct(
            lit(grain).alias("grain"), genre.alias("genre"), decade.alias("decade")
        )

    genres = coalesce(distinct_genres("genres"), array())
    group_keys = concat(
        transform(genres, lambda genre: build_group_key("genre_decade", genre, decade)),
        transform(genres, lambda genre: build_group_key("genre", genre, null_decade)),
        array(
            build_group_key("decade", null_genre, decade),
            build_group_key("all", null_genre, null_decade),
        ),
    )
    exploded = movies.select(inline(group_keys), "movielens_rating_count", _STARS)
    return exploded.groupBy("grain", "genre", "decade").agg(
        count("*").alias("movie_count"),
        sum_or_zero("movielens_rating_count").alias("rating_count"),
        mean_of_all_ratings().alias("weighted_mean"),
        avg(_STARS).alias("unweighted_mean"),
    )


def score_agreement(
    movies: DataFrame, min_ratings: int = 30, min_votes: int = MIN_SUPPORT
) -> DataFrame:
    """Compute both ten-point mean scores per genre, and their Pearson correlation across movies."""
    eligible = filter_by_min_support(movies, min_ratings, min_votes).filter(
        isnotnull(_SCORE)
    )
    by_genre = eligible.withColumn("genre", explode(distinct_genres("genres")))
    # The built-in correlation raises on a constant column in ANSI mode.
    both_have_variance = (F.min(_STARS) < F.max(_STARS)) & (
        F.min(_SCORE) < F.max(_SCORE)
    )
    pearson = try_divide(
        covar_pop(_STARS, _SCORE), stddev_pop(_STARS) * stddev_pop(_SCORE)
    )
    return by_genre.groupBy("genre").agg(
        count("*").alias("movie_count"),
        to_ten_point_scale(avg(_STARS)).alias("movielens_ten_point"),
        avg(_SCORE).alias("imdb_ten_point"),
        when(both_have_variance, pearson).alias("correlation"),
    )
