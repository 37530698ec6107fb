"""Data quality gates that decide, per verified delivery, whether it can be loaded and published."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, count, count_if, expr

from reelfold.functions.text import first_matching_label
from reelfold.functions.titles import genre_pieces, title_year
from reelfold.operators.catalog import join_movie_links, get_title_attributes
from reelfold.operators.joins import lookup_join
from reelfold.operators.ratings import is_valid
from reelfold.operators.reshape import union_all

DELIVERY_KEY = ("delivery_id",)

_REPORT_COLUMNS = (
    *("raw_rating_rows", "valid_rating_rows", "rejected_rating_rows"),
    *("movie_rows", "movies_with_imdb_rating"),
)


def compute_delivery_counts(
    verified_deliveries: DataFrame, raw_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the counts that the gates need to each accepted delivery, computed from `raw_tables`.

    A duplicate title in the title files would fan out the movies joined to it. The fan-out is
    computed by multiplying duplicate counts, without generating the rows.
    """
    title_join_key = [*DELIVERY_KEY, "tconst"]
    movie_join_key = [*DELIVERY_KEY, "movie_id"]
    basics = (
        get_title_attributes(raw_tables["title_basics"], DELIVERY_KEY)
        .groupBy(*title_join_key)
        .agg(
            count("*").alias("basic_copies"),
            F.min("release_year").alias("outside_year"),
        )
    )
    score_counts = (
        raw_tables["title_ratings"]
        .groupBy(*title_join_key)
        .agg(
            count("*").alias("score_copies"),
            count("average_rating").alias("scored_copies"),
        )
    )
    linked_movies = join_movie_links(
        raw_tables["movies"], raw_tables["links"], DELIVERY_KEY
    )
    enriched_movies = lookup_join(
        lookup_join(linked_movies, basics, title_join_key), score_counts, title_join_key
    )
    catalog = enriched_movies.fillna(1, ["basic_copies", "score_copies"]).select(
        *movie_join_key,
        expr("basic_copies * score_copies").alias("copies"),
        expr("basic_copies * scored_copies").alias("scored_copies"),
        coalesce("outside_year", title_year("title")).alias("release_year"),
        (array_size(genre_pieces("genres")) > 0).alias("has_genre"),
    )
    rating_counts = (
        raw_tables["ratings"]
        .groupBy(*movie_join_key)
        .agg(count("*").alias("raw"), count_if(is_valid()).alias("valid"))
    )
    counts = (
        catalog.join(rating_counts, movie_join_key, "full")
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.sum("raw").alias("raw_rating_rows"),
            F.sum("valid").alias("valid_rating_rows"),
            expr("sum(raw - valid)").alias("rejected_rating_rows"),
            F.sum("copies").alias("movie_rows"),
            F.sum("scored_copies").alias("movies_with_imdb_rating"),
            expr("count_if(copies > 1)").alias("multiplied_movies"),
            expr("sum(valid) FILTER (WHERE copies IS NULL)").alias(
                "unknown_movie_ratings"
            ),
            count("release_year").alias("dated_movies"),
            expr("count_if(has_genre AND valid > 0)").alias("rated_movies_with_genre"),
        )
    )
    return (
        verified_deliveries.filter("status = 'ok'")
        .join(counts, list(DELIVERY_KEY), "left")
        .fillna(0)
    )


def quality_gate(counts: DataFrame) -> DataFrame:
    """Return each delivery's transform counts and `status`: "ok" or its first failed check."""
    return counts.select(
        *DELIVERY_KEY,
        *_REPORT_COLUMNS,
        first_matching_label(_load_failure_conditions()).alias("status"),
    )


def evaluate_publish_gate(
    verified_deliveries: DataFrame, counts: DataFrame
) -> DataFrame:
    """Return each delivery's `status`: "ok" or its first failed file, load, key or view check."""
    failure_conditions = _load_failure_conditions() | {
        "repeated_title": expr("multiplied_movies > 0"),
        "unknown_movies": expr("unknown_movie_ratings > 0"),
        "no_release_years": expr("dated_movies = 0"),
        "no_genres": expr("rated_movies_with_genre = 0"),
    }
    gate_results = counts.select(
        *DELIVERY_KEY, first_matching_label(failure_conditions).alias("status")
    )
    return union_all(
        [
            verified_deliveries.filter("status != 'ok'").select(
                *DELIVERY_KEY, "status"
            ),
            gate_results,
        ]
    )


def _load_failure_conditions() -> dict[str, Column]:
    return {
        "rating_total": expr("raw_rating_rows != declared_ratings"),
        "invalid_ratings": expr("rejected_rating_rows > 0"),
        "movie_total": expr("movie_rows != declared_movies"),
        "no_imdb_ratings": expr("movies_with_imdb_rating = 0"),
    }
