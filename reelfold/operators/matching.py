"""Match box office and award films, which have no ids, to the catalog by title and year.

A match must be unambiguous: if two catalog movies share a title key and release year, neither
is chosen. Unmatched films are always kept, with null movie columns. The `movies` input may contain
any subset of the score columns; those present are included in the match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from reelfold.functions.text import first_matching_label
from reelfold.functions.titles import catalog_title_key, title_key
from reelfold.operators.joins import lookup_join
from reelfold.operators.reshape import union_labelled
from reelfold.schemas import SCORE_COLUMNS

# Earliest ceremony year to match, and the assumed number of years between release and ceremony.
FIRST_MATCHED_CEREMONY = 1980
CEREMONY_LAG_YEARS = 1

_JOIN_KEY = ["title_key", "sought_year"]


def get_score_columns(movies: DataFrame) -> list[str]:
    return [name for name in SCORE_COLUMNS if name in movies.columns]


def build_movie_keys(movies: DataFrame) -> DataFrame:
    return movies.select(
        "movie_id", catalog_title_key("title").alias("title_key"), "release_year"
    )


def match_candidates(movies: DataFrame) -> DataFrame:
    """Return each movie's `title_key` and the `match_count` of movies sharing that key and year."""
    # Structs compare null fields as equal, so movies without a title or year are counted too.
    movie_keys = build_movie_keys(movies).select(
        "movie_id", struct("title_key", "release_year").alias("slot")
    )
    key_counts = movie_keys.groupBy("slot").agg(count("*").alias("match_count"))
    return lookup_join(movie_keys, key_counts, ["slot"]).select(
        "movie_id", "slot.*", "match_count"
    )


def match_titles(
    films: DataFrame, title_column: str, year: Column, movies: DataFrame
) -> DataFrame:
    """Add a `movie` struct with the unique match on title and `year`, or null if there is none."""
    movie_struct = struct(
        "movie_id",
        col("title").alias("movielens_title"),
        "release_year",
        *get_score_columns(movies),
    )
    candidates = movies.groupBy(
        catalog_title_key("title").alias("title_key"),
        col("release_year").alias("sought_year"),
    ).agg(count("*").alias("movies"), F.min(movie_struct).alias("movie"))
    keyed_films = films.withColumns(
        {"title_key": title_key(title_column), "sought_year": year}
    )
    matched = lookup_join(keyed_films, candidates.filter("movies = 1"), _JOIN_KEY)
    return matched.select(*films.columns, "movie")


def box_office_matches(gross_films: DataFrame, movies: DataFrame) -> DataFrame:
    """Left-join each box office chart row to its matching catalog movie."""
    matched = match_titles(gross_films, "title", col("release_year"), movies)
    return matched.selectExpr(
        *(
            "page_id",
            "rank",
            "title AS web_title",
            "release_year",
            "worldwide_gross_usd",
        ),
        *("source_url", "snapshot_at_utc", "movie.movie_id", "movie.movielens_title"),
        *(f"movie.{name}" for name in get_score_columns(movies)),
    )


def award_films(
    award_counts: DataFrame,
    movies: DataFrame,
    first_ceremony: int = FIRST_MATCHED_CEREMONY,
    lag_years: int = CEREMONY_LAG_YEARS,
) -> DataFrame:
    """Left-join each film and ceremony to its movie. Rows before `first_ceremony` stay unmatched."""
    matched = match_titles(
        award_counts,
        "film_title",
        _infer_release_year(first_ceremony, lag_years),
        movies,
    )
    return matched.select(*award_counts.columns, "movie.*")


def award_details(
    award_records: DataFrame,
    movie_metrics: DataFrame,
    first_ceremony: int = FIRST_MATCHED_CEREMONY,
    lag_years: int = CEREMONY_LAG_YEARS,
) -> DataFrame:
    """Left-join each nomination to its movie and scores, using the same rules as `award_films`."""
    year = _infer_release_year(first_ceremony, lag_years)
    return match_titles(award_records, "film_title", year, movie_metrics).select(
        *award_records.columns,
        "movie.movie_id",
        *("movie.movielens_average_rating", "movie.movielens_rating_count"),
        *("movie.imdb_average_rating", "movie.imdb_vote_count"),
    )


def find_unmatched_titles(
    gross_films: DataFrame,
    award_counts: DataFrame,
    movie_keys: DataFrame,
    first_ceremony: int = FIRST_MATCHED_CEREMONY,
    lag_years: int = CEREMONY_LAG_YEARS,
) -> DataFrame:
    """Return each unmatched source, title and year with the `reason` it did not match.

    `movie_keys` is the output of `build_movie_keys`.
    """
    sources = {
        "box_office": gross_films.selectExpr("title", "release_year AS sought_year"),
        "awards": award_counts.selectExpr(
            "film_title AS title", f"ceremony_year - {lag_years} AS sought_year"
        ),
    }
    source_titles = (
        union_labelled("source", sources)
        .groupBy("source", "title", "sought_year")
        .agg(count("*").alias("row_count"))
        .withColumn("title_key", title_key("title"))
    )
    key_counts = movie_keys.groupBy(
        "title_key", col("release_year").alias("sought_year")
    ).count()
    known_keys = movie_keys.select(
        "title_key", lit(True).alias("key_is_known")
    ).distinct()
    joined = lookup_join(
        lookup_join(source_titles, key_counts, _JOIN_KEY), known_keys, ["title_key"]
    )
    is_before_cutoff = (col("source") == "awards") & (
        col("sought_year") < first_ceremony - lag_years
    )
    reasons = {
        f"before_{first_ceremony}": is_before_cutoff,
        "matched": col("count") == 1,
        "ambiguous": col("count") > 1,
        "empty_key": col("title_key") == "",
        "other_year": col("key_is_known"),
    }
    reason = first_matching_label(reasons, "no_such_title").alias("reason")
    match_results = joined.select(
        "source", "title", "sought_year", "title_key", reason, "row_count"
    )
    return match_results.filter("reason != 'matched'")


def _infer_release_year(first_ceremony: int, lag_years: int) -> Column:
    ceremony_year = col("ceremony_year")
    return when(ceremony_year >= first_ceremony, ceremony_year - lag_years)
