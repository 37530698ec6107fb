"""Build the movie dimension by joining the catalog to IMDb titles and ratings.

Each step adds the columns of one source, so a report joins only the sources it needs. `scope` lists
extra join keys that separate independent datasets, such as deliveries; IDs never match across them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull

from reelfold.functions.numbers import lenient_integer
from reelfold.functions.titles import canonical_id, title_year
from reelfold.operators.joins import lookup_join
from reelfold.schemas import CORE_SCHEMAS


def join_movie_links(
    movies: DataFrame, links: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return one row per catalog movie with `has_link`, its external IDs and the IMDb `tconst`.

    Duplicates in either table are resolved deterministically by keeping the minimum row.
    """
    keys = [*scope, "movie_id"]
    movie_rows = movies.selectExpr(
        *keys, "struct(title, genres) AS entry", "NULL AS link"
    )
    link_rows = links.filter("movie_id IS NOT NULL").selectExpr(
        *keys, "NULL", "struct(imdb_id, tmdb_id)"
    )
    # Aggregating the union deduplicates and joins both tables in a single shuffle.
    joined = (
        movie_rows.union(link_rows)
        .groupBy(*keys)
        .agg(*(F.min(c).alias(c) for c in ("entry", "link")))
    )
    return joined.filter("entry IS NOT NULL").select(
        *keys,
        "entry.*",
        "link.*",
        canonical_id("link.imdb_id").alias("tconst"),
        isnotnull("link").alias("has_link"),
    )


def get_title_attributes(
    title_basics: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return `release_year` and `runtime_minutes` for every IMDb title, regardless of type."""
    return title_basics.select(
        *scope,
        "tconst",
        lenient_integer("start_year").alias("release_year"),
        lenient_integer("runtime_minutes").alias("runtime_minutes"),
    )


def with_title_attributes(
    movies: DataFrame, title_basics: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add IMDb's `runtime_minutes` and `release_year`, falling back to the year in the title."""
    enriched = lookup_join(
        movies, get_title_attributes(title_basics, scope), [*scope, "tconst"]
    )
    return enriched.withColumn(
        "release_year", coalesce("release_year", title_year("title"))
    )


def with_title_scores(
    movies: DataFrame, title_ratings: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add `imdb_average_rating` and `imdb_vote_count` from `title_ratings`."""
    scores = title_ratings.selectExpr(
        *scope,
        "tconst",
        "average_rating AS imdb_average_rating",
        "num_votes AS imdb_vote_count",
    )
    return lookup_join(movies, scores, [*scope, "tconst"])


def dim_movies(
    movies: DataFrame,
    links: DataFrame,
    title_basics: DataFrame,
    title_ratings: DataFrame,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Build the full movie dimension. Movies without a link or IMDb match are kept, with nulls."""
    enriched = with_title_attributes(
        join_movie_links(movies, links, scope), title_basics, scope
    )
    return with_title_scores(enriched, title_ratings, scope).select(
        *scope, *CORE_SCHEMAS["dim_movies"].names
    )
