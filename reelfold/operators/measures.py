"""The dashboard's 33 measures, each a single-view aggregate valid under any grouping and filter.

Filters do not propagate across views, so a year range on one view does not affect the others.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    struct,
    try_divide,
    when,
)

from reelfold.functions.numbers import to_ten_point_scale, weighted_mean
from reelfold.functions.times import utc_clock
from reelfold.operators.joins import lookup_join
from reelfold.operators.metrics import mean_of_all_ratings

# Minimum number of ratings or votes required to display or compare a score.
MIN_SUPPORT = 1000

# The release years in which a nomination can be matched to a movie.
AWARD_RELEASE_YEARS = (1979, 2023)


def filter_by_release_year(df: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """Filter to an inclusive range of release years. Rows with a null year are dropped."""
    return df.filter(col("release_year").between(start_year, end_year))


def filter_by_min_support(
    movies: DataFrame, min_ratings: int = MIN_SUPPORT, min_votes: int = MIN_SUPPORT
) -> DataFrame:
    """Filter to movies with at least `min_ratings` MovieLens ratings and `min_votes` IMDb votes."""
    return movies.filter(
        (col("movielens_rating_count") >= min_ratings) & has_min_votes(min_votes)
    )


def has_min_votes(min_votes: int = MIN_SUPPORT) -> Column:
    return col("imdb_vote_count") >= min_votes


def filter_award_eligible(
    movies: DataFrame,
    min_votes: int = MIN_SUPPORT,
    years: tuple[int, int] = AWARD_RELEASE_YEARS,
) -> DataFrame:
    """Filter to movies with enough IMDb votes, released in the years covered by award matching."""
    return filter_by_release_year(movies, *years).filter(has_min_votes(min_votes))


def is_winner(min_votes: int = MIN_SUPPORT) -> Column:
    return (col("win_count") > 0) & has_min_votes(min_votes)


def is_losing_nominee(min_votes: int = MIN_SUPPORT) -> Column:
    return (col("win_count") == 0) & has_min_votes(min_votes)


def weighted_mean_with_min_support(
    value: str, weight: str, min_support: int = MIN_SUPPORT
) -> Column:
    """Return a weighted mean aggregate that is null if the total weight is below `min_support`."""
    return when(F.sum(weight) >= min_support, weighted_mean(value, weight))


def star_trend(min_support: int = MIN_SUPPORT) -> Column:
    """Average MovieLens ratings over release years, scaled to ten; null below `min_support`."""
    mean_rating = weighted_mean_with_min_support(
        "movielens_average_rating", "movielens_rating_count", min_support
    )
    return to_ten_point_scale(mean_rating)


def score_trend(min_support: int = MIN_SUPPORT) -> Column:
    """Average IMDb ratings over release years, weighted by votes; null below `min_support`."""
    return weighted_mean_with_min_support(
        "imdb_weighted_average_rating", "imdb_vote_count", min_support
    )


def mean_score_where(condition: Column) -> Column:
    return avg(when(condition, col("imdb_average_rating")))


def _latest_snapshot() -> Column:
    return utc_clock(F.max("snapshot_at_utc"))


def _count_matched_movies() -> Column:
    return count_if(col("wikidata_id") != "")


def _count_coproductions() -> Column:
    return count_distinct(when(col("movie_country_count") > 1, col("movie_id")))


# Measures by view. Those named "mean" are unweighted; other averages weight by ratings or votes.
MEASURES: dict[str, dict[str, Callable[[], Column]]] = {
    "catalog_overview": {
        "movie_count": lambda: F.sum("movie_count"),
        "rated_movie_count": lambda: F.sum("rated_movie_count"),
        "rating_total": lambda: F.sum("movielens_rating_count"),
        "vote_total": lambda: F.sum("imdb_vote_count"),
    },
    "release_year_metrics": {
        "rating_total": lambda: F.sum("movielens_rating_count"),
        "movielens_ten_point": star_trend,
        "imdb_ten_point": score_trend,
    },
    "genres_view": {
        "rating_count": lambda: F.sum("rating_count"),
        "movielens_average_rating": lambda: weighted_mean(
            "movielens_average_rating", "rating_count"
        ),
    },
    "movies_view": {
        "movie_count": lambda: count("*"),
        "movielens_mean": lambda: avg("movielens_average_rating"),
        "imdb_mean": lambda: avg("imdb_average_rating"),
        "rating_total": lambda: F.sum("movielens_rating_count"),
        "vote_total": lambda: F.sum("imdb_vote_count"),
    },
    "box_office_matches": {
        "chart_rows": lambda: count("*"),
        "matched_rows": lambda: count("movie_id"),
        "total_gross_usd": lambda: F.sum("worldwide_gross_usd"),
        "movielens_mean": lambda: avg("movielens_average_rating"),
        "imdb_mean": lambda: avg("imdb_average_rating"),
        "latest_snapshot": _latest_snapshot,
    },
    "movie_entities": {
        "found_movie_count": _count_matched_movies,
        "coverage": lambda: try_divide(_count_matched_movies(), count("*")),
        "latest_snapshot": _latest_snapshot,
    },
    "movie_countries": {
        "movie_count": lambda: count_distinct("movie_id"),
        "coproduction_count": _count_coproductions,
        "movielens_average_rating": mean_of_all_ratings,
    },
    "award_films": {
        "win_count": lambda: F.sum("win_count"),
        "nomination_count": lambda: F.sum("nomination_count"),
        "imdb_mean": lambda: avg("imdb_average_rating"),
        "latest_snapshot": _latest_snapshot,
        "winner_imdb_mean": lambda: mean_score_where(is_winner()),
        "nominee_imdb_mean": lambda: mean_score_where(is_losing_nominee()),
    },
}

# The only `award_films` measure that also reads the movies; see `compute_never_nominated_mean`.
NEVER_NOMINATED_MEAN = "never_nominated_imdb_mean"


def get_measure_columns(view: str, names: Sequence[str] | None = None) -> list[Column]:
    """Return aggregate columns for the named measures of `view`, or all of them by default."""
    return [MEASURES[view][name]().alias(name) for name in names or MEASURES[view]]


def evaluate(
    df: DataFrame,
    view: str,
    group_cols: Sequence[str] = (),
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Compute the measures of `view` over `df`, which is that view or a filtered subset of it."""
    return df.groupBy(*group_cols).agg(*get_measure_columns(view, names))


def compute_never_nominated_mean(
    award_films: DataFrame, movies: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean IMDb rating of eligible movies absent from each group of `award_films`.

    Each group's nominee totals are subtracted from the overall totals, which avoids a cross join
    between the groups and the full catalog.
    """
    eligible = filter_award_eligible(movies).selectExpr(
        "movie_id AS nominee_id", "imdb_average_rating AS eligible_score"
    )
    totals = struct(
        coalesce(F.sum("eligible_score"), lit(0.0)).alias("points"),
        count("eligible_score").alias("movies"),
    )
    nominees = award_films.select(
        *group_cols, col("movie_id").alias("nominee_id")
    ).distinct()
    nominee_totals = (
        lookup_join(nominees, eligible, ["nominee_id"])
        .groupBy(*group_cols)
        .agg(totals.alias("named"))
    )
    mean_expr = (
        "try_divide(everyone.points - named.points, everyone.movies - named.movies)"
    )
    combined_totals = nominee_totals.withColumn(
        "everyone", eligible.agg(totals).scalar()
    )
    return combined_totals.select(
        *group_cols, expr(mean_expr).alias(NEVER_NOMINATED_MEAN)
    )
