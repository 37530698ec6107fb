"""Extract each movie's Wikidata items and countries from cached lookup responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    isnull,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
)

from reelfold.functions.text import (
    empty_to_null,
    first_matching_label,
    sort_and_concat,
    split_list,
)
from reelfold.functions.titles import ITEM_ID_PATTERN, TITLE_ID_PATTERN, all_match
from reelfold.operators.joins import lookup_join
from reelfold.operators.matching import get_score_columns
from reelfold.sources.bindings import parse_bindings


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response's `bindings` and set `status` to "ok" or its first failed check."""
    parsed = responses.withColumn("bindings", parse_bindings("body"))
    failure_conditions = {
        "bad_request": (size("requested_ids") == 0)
        | ~all_match("requested_ids", TITLE_ID_PATTERN),
        "unreadable": isnull("bindings"),
        "foreign_id": size(array_except("bindings.imdb_id", "requested_ids")) > 0,
        "bad_item": ~all_match("bindings.wikidata_id", ITEM_ID_PATTERN),
    }
    return parsed.withColumn("status", first_matching_label(failure_conditions)).drop(
        "body"
    )


def response_audit(parsed: DataFrame) -> DataFrame:
    binding_count = coalesce(array_size("bindings"), lit(0)).cast("bigint")
    return parsed.select("file_name", "status", binding_count.alias("binding_count"))


def extract_all_bindings(parsed: DataFrame) -> DataFrame:
    """Explode the bindings of all readable responses, valid or not, with a 1-based `binding_no`."""
    exploded = parsed.select(
        "file_name", posexplode_outer("bindings").alias("index", "binding")
    )
    # An inner explode would make Spark parse each body again just to skip empty arrays early.
    bindings = exploded.filter("index IS NOT NULL")
    return bindings.selectExpr("file_name", "index + 1 AS binding_no", "binding.*")


def extract_accepted_bindings(parsed: DataFrame) -> DataFrame:
    """Explode the bindings of accepted responses, keeping `file_name` and `snapshot_at`."""
    accepted_bindings = when(col("status") == "ok", col("bindings"))
    return parsed.select("file_name", "snapshot_at", inline(accepted_bindings))


def collect_countries() -> Column:
    """Return an aggregate expression that collects the bindings' distinct, non-empty countries."""
    return collect_set(empty_to_null(col("country")))


def entity_countries(parsed: DataFrame) -> DataFrame:
    """Return one row per title and item with its sorted countries concatenated, or null if none."""
    grouped_bindings = extract_accepted_bindings(parsed).groupBy(
        "imdb_id", "wikidata_id"
    )
    return grouped_bindings.agg(
        sort_and_concat(collect_countries()).alias("country_of_origin")
    )


def entity_films(parsed: DataFrame) -> DataFrame:
    """Return `entity_countries` with provenance. `parsed` is read twice, so materialize it first.

    Accepted responses are treated as one source, so every row gets their minimum source URL and
    latest snapshot time.
    """
    is_accepted = col("status") == "ok"
    provenance = parsed.agg(
        struct(
            F.min(when(is_accepted, col("source_url"))).alias("source_url"),
            F.max(when(is_accepted, col("snapshot_at"))).alias("snapshot_at_utc"),
        )
    )
    entities = entity_countries(parsed)
    with_provenance = entities.withColumn("provenance", provenance.scalar())
    return with_provenance.select(*entities.columns, "provenance.*")


def with_entities(movies: DataFrame, entity_films: DataFrame) -> DataFrame:
    """Add the Wikidata items for each movie's title, their country lists and latest snapshot time.

    Country lists are deduplicated as whole strings, so "A" and "A; B" combine into "A; A; B".
    """
    per_title = entity_films.groupBy(col("imdb_id").alias("tconst")).agg(
        sort_and_concat(collect_set("wikidata_id")).alias("wikidata_id"),
        sort_and_concat(collect_set("country_of_origin")).alias("country_of_origin"),
        F.max("snapshot_at_utc").alias("snapshot_at_utc"),
    )
    return lookup_join(movies, per_title, ["tconst"])


def movie_entities(movie_metrics: DataFrame, entity_films: DataFrame) -> DataFrame:
    """Return one row per movie with its scores and entities, keeping unmatched movies."""
    return with_entities(movie_metrics, entity_films).select(
        *("movie_id", "title", "release_year"),
        *get_score_columns(movie_metrics),
        *("wikidata_id", "country_of_origin", "snapshot_at_utc"),
    )


def with_countries(movies: DataFrame, entity_films: DataFrame) -> DataFrame:
    """Add `countries`, the sorted distinct countries across all items for each movie's title."""
    title_countries = entity_films.select(
        col("imdb_id").alias("tconst"),
        explode(split_list("country_of_origin")).alias("country"),
    )
    per_title = title_countries.groupBy("tconst").agg(
        sort_array(collect_countries()).alias("countries")
    )
    joined = lookup_join(movies, per_title, ["tconst"])
    return joined.withColumn("countries", coalesce("countries", array()))


def movie_countries(movies: DataFrame, entity_films: DataFrame) -> DataFrame:
    """Return one row per movie and production country, so a co-production counts fully in each."""
    return with_countries(movies, entity_films).select(
        "movie_id",
        explode("countries").alias("country"),
        size("countries").cast("bigint").alias("movie_country_count"),
        *get_score_columns(movies),
    )
