"""Detect likely duplicate movies in the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from reelfold.functions.titles import catalog_title_key
from reelfold.operators.components import connected_components
from reelfold.operators.joins import lookup_join
from reelfold.storage.scratch import materialize


def group_duplicate_movies(movies: DataFrame) -> DataFrame:
    """Return the `group_id` (smallest movie id) and `group_size` of each movie's duplicate group.

    Movies are linked transitively by a shared title id, TMDB id, or title key and year. To avoid
    generating all pairs, each movie gets an edge only to the smallest id with the same match key.
    """
    movie_attributes = materialize(
        movies.select(
            "movie_id",
            "tconst",
            "tmdb_id",
            catalog_title_key("title").alias("key"),
            "release_year",
        )
    )
    match_keys = movie_attributes.selectExpr(
        "movie_id",
        """stack(3, 'tconst', tconst, 0, 'tmdb', tmdb_id, 0, 'title', key, release_year)
           AS (kind, value, year)""",
    ).filter("value != '' AND year IS NOT NULL")
    key_columns = ["kind", "value", "year"]
    key_stats = match_keys.groupBy(*key_columns).agg(
        F.min("movie_id").alias("low"), count("*").alias("movies")
    )
    edges = lookup_join(
        match_keys, key_stats.filter("movies > 1"), key_columns, "inner"
    )
    components = connected_components(
        edges.selectExpr("movie_id AS high", "low").filter("high > low")
    )

    movie_groups = movie_attributes.join(
        components.withColumnRenamed("high", "movie_id"), "movie_id", "left"
    )
    movie_groups = movie_groups.selectExpr(
        "movie_id", "coalesce(low, movie_id) AS group_id"
    )
    duplicate_counts = components.groupBy(col("low").alias("group_id")).count()
    return lookup_join(movie_groups, duplicate_counts, ["group_id"]).selectExpr(
        "movie_id", "group_id", "coalesce(count, 0) + 1 AS group_size"
    )
