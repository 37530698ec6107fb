"""Data quality checks. Each returns a `passed` column that `assert_checks_passed` can enforce."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    sha2,
    when,
)

from reelfold.errors import CheckFailed
from reelfold.functions.numbers import percent, sum_or_zero
from reelfold.functions.text import first_matching_label
from reelfold.operators.joins import lookup_join
from reelfold.operators.ratings import is_valid
from reelfold.operators.reshape import (
    unpivot_summary,
    combine_summaries,
    union_labelled,
)

_MAX_FAILURES_SHOWN = 10


def assert_checks_passed(checks: DataFrame, description: str) -> None:
    """Raise `CheckFailed` with sample failures unless `passed` is true for every row."""
    failures = checks.filter("passed IS NOT TRUE").take(_MAX_FAILURES_SHOWN)
    if failures:
        raise CheckFailed(
            f"{description} failed: " + "; ".join(str(row.asDict()) for row in failures)
        )


def row_count(df: DataFrame, output_col: str = "row_count") -> DataFrame:
    return df.agg(count("*").alias(output_col))


def check_keys(
    df: DataFrame, keys: Sequence[str], required_cols: Sequence[str] = ()
) -> DataFrame:
    """Return a single-row summary of null and duplicate keys in `df`.

    A row with a null in any of `required_cols` is counted as having a null key.
    """
    has_nulls = reduce(or_, map(isnull, [*keys, *required_cols]))
    key_counts = df.groupBy(*keys, has_nulls.alias("incomplete")).agg(
        count("*").alias("copies")
    )
    summary = key_counts.agg(
        sum_or_zero("copies").alias("row_count"),
        sum_or_zero(expr("IF(incomplete, copies, 0)")).alias("null_key_rows"),
        count_if(expr("copies > 1 AND NOT incomplete")).alias("repeated_keys"),
        sum_or_zero(expr("IF(incomplete, 0, copies - 1)")).alias("surplus_rows"),
    )
    return summary.withColumn("passed", expr("null_key_rows = 0 AND repeated_keys = 0"))


def compute_transform_counts(
    raw_rating_rows: int, valid_rating_rows: int, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return a single-row summary of row counts for the four core tables and rejected ratings."""
    counts = combine_summaries(
        tables["dim_movies"].agg(
            count("*").alias("movie_rows"),
            count("imdb_average_rating").alias("movies_with_imdb_rating"),
        ),
        row_count(tables["movie_metrics"], "movie_metric_rows"),
        row_count(tables["genre_metrics"], "genre_metric_rows"),
    )
    raw_count, valid_count = (
        lit(n).cast("bigint") for n in (raw_rating_rows, valid_rating_rows)
    )
    return counts.select(
        raw_count.alias("raw_rating_rows"),
        valid_count.alias("valid_rating_rows"),
        (raw_count - valid_count).alias("rejected_rating_rows"),
        "*",
    )


def transform_checks(
    report: DataFrame,
    expected_ratings: int | None = None,
    expected_movies: int | None = None,
) -> DataFrame:
    """Validate the output of `compute_transform_counts`.

    Checks that no ratings were rejected, some movie has an IMDb rating, and any given totals match.
    """
    checks = {
        "invalid_ratings": _check_equals("rejected_rating_rows", lit(0)),
        "imdb_ratings": _check_at_least_one("movies_with_imdb_rating"),
    }
    if expected_ratings is not None:
        checks["rating_total"] = _check_equals("raw_rating_rows", lit(expected_ratings))
    if expected_movies is not None:
        checks["movie_total"] = _check_equals("movie_rows", lit(expected_movies))
    return unpivot_summary(report, "check_name", checks)


def compute_expected_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the expected `valid_rating_rows` and `movie_rows` from the raw inputs."""
    return combine_summaries(
        row_count(ratings.filter(is_valid()), "valid_rating_rows"),
        row_count(movies.select("movie_id").distinct(), "movie_rows"),
    )


def reconcile(expected: DataFrame, published: Mapping[str, DataFrame]) -> DataFrame:
    """Reconcile the published tables and views with each other and with the `expected` counts.

    `expected` is one row with `valid_rating_rows` and `movie_rows`. Valid ratings of movies missing
    from the catalog are not counted in the overview, which fails the `overview_total` check.
    """
    table_names = (
        *("fact_ratings", "dim_movies", "movie_metrics"),
        *("movies_view", "release_year_metrics", "genres_view"),
    )
    counts = combine_summaries(
        expected.select("valid_rating_rows", "movie_rows"),
        published["catalog_overview"].select("movielens_rating_count"),
        *(row_count(published[name], name) for name in table_names),
    )
    checks = {
        "fact_rows": _check_equals("fact_ratings", col("valid_rating_rows")),
        "dimension_rows": _check_equals("dim_movies", col("movie_rows")),
        "metric_rows": _check_equals("movie_metrics", col("dim_movies")),
        "movie_view_rows": _check_equals("movies_view", col("dim_movies")),
        "overview_total": _check_equals("movielens_rating_count", col("fact_ratings")),
        "year_view_rows": _check_at_least_one("release_year_metrics"),
        "genre_view_rows": _check_at_least_one("genres_view"),
    }
    return unpivot_summary(counts, "check_name", checks)


def check_sampled_aggregates(
    movie_metrics: DataFrame,
    ratings: DataFrame,
    sample_size: int = 100,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Check stored counts and means against the raw `ratings` for a sample of rated movies.

    Samples the movie IDs with the smallest SHA-256, which is deterministic regardless of row order.
    """
    rated_movies = movie_metrics.filter("movielens_rating_count > 0").selectExpr(
        "movie_id",
        "movielens_rating_count AS stored_count",
        "movielens_average_rating AS stored_mean",
    )
    sample = rated_movies.orderBy(sha2(col("movie_id").cast("string"), 256)).limit(
        sample_size
    )
    valid_rating = when(is_valid(), col("rating"))
    recomputed = (
        ratings.join(broadcast(sample.select("movie_id")), "movie_id")
        .groupBy("movie_id")
        .agg(
            count("*").alias("raw_rows"),
            count(valid_rating).alias("source_count"),
            avg(valid_rating).alias("source_mean"),
        )
    )
    joined = sample.join(recomputed, "movie_id", "left").fillna(
        0, ["raw_rows", "source_count"]
    )
    means_match = F.abs(col("stored_mean") - col("source_mean")) <= tolerance
    stats_match = (col("stored_count") == col("source_count")) & means_match
    return joined.withColumn("passed", stats_match.eqNullSafe(True))


def join_coverage(
    valid_df: DataFrame, linked_movies: DataFrame, title_ratings: DataFrame
) -> DataFrame:
    """Count `join_movie_links` rows and valid ratings by the `stage` where the IMDb join fails."""
    scores = title_ratings.select(
        "tconst", isnotnull("average_rating").alias("has_score")
    )
    all_movies = linked_movies.join(
        valid_df.groupBy("movie_id").count(), "movie_id", "full"
    )
    failure_conditions = {
        "unknown_movie": isnull("has_link"),
        "no_link": ~col("has_link"),
        "no_imdb_id": isnull("tconst"),
        "no_title_rating": isnull("has_score"),
        "no_score": ~col("has_score"),
    }
    stages = [*failure_conditions, "scored"]
    labelled = lookup_join(all_movies, scores, ["tconst"]).withColumn(
        "stage", first_matching_label(failure_conditions, "scored")
    )
    summary = labelled.selectExpr(
        *(f"count_if(stage = '{stage}') AS {stage}_movies" for stage in stages),
        *(
            f"sum(count) FILTER (WHERE stage = '{stage}') AS {stage}_ratings"
            for stage in stages
        ),
    ).fillna(0)
    row_specs = {
        stage: {
            "movie_count": col(f"{stage}_movies"),
            "rating_count": col(f"{stage}_ratings"),
        }
        for stage in stages
    }
    return unpivot_summary(summary, "stage", row_specs)


def compute_match_coverage(
    box_office_matches: DataFrame, movie_entities: DataFrame, award_films: DataFrame
) -> DataFrame:
    """Count matched and unmatched rows per enrichment source. A source with no matches fails."""

    def summarize_matches(df: DataFrame, match_col: str) -> DataFrame:
        return df.agg(
            count("*").alias("total_rows"),
            count(match_col).alias("matched_rows"),
            count_if(isnull(match_col)).alias("unmatched_rows"),
            F.max("snapshot_at_utc").alias("latest_snapshot"),
        )

    sources = {
        "box_office": summarize_matches(box_office_matches, "movie_id"),
        "entities": summarize_matches(movie_entities, "wikidata_id"),
        "awards": summarize_matches(award_films, "movie_id"),
    }
    return union_labelled("source", sources).withColumn(
        "passed", col("matched_rows") > 0
    )


def compute_enrichment_counts(
    movies: DataFrame, tables: Mapping[str, DataFrame], coverage: DataFrame
) -> DataFrame:
    """Return one row of row counts, ID coverage and match counts for the three enrichment `tables`.

    `coverage` is the output of `compute_match_coverage`.
    """
    requested_ids = movies.filter("tconst IS NOT NULL").groupBy("tconst").count()
    returned_ids = tables["entity_films"].select("imdb_id").distinct()
    requested_count = sum_or_zero("count")
    matched_count = count("imdb_id")
    id_coverage = requested_ids.join(
        returned_ids, col("tconst") == col("imdb_id"), "left"
    ).agg(
        requested_count.alias("requested_ids"),
        matched_count.alias("matched_ids"),
        (requested_count - matched_count).alias("unmatched_ids"),
        percent(matched_count, requested_count).alias("coverage_percent"),
    )
    match_summary = coverage.selectExpr(
        "max(matched_rows) FILTER (WHERE source = 'box_office') AS web_matched_movies",
        "max(matched_rows) FILTER (WHERE source = 'entities') AS entity_matched_movies",
        "max(matched_rows) FILTER (WHERE source = 'awards') AS award_matched_movies",
    )
    return combine_summaries(
        row_count(tables["gross_films"], "web_scraped_rows"),
        row_count(tables["entity_films"], "entity_rows"),
        row_count(tables["award_records"], "award_rows"),
        id_coverage,
        match_summary,
    )


def _check_equals(observed_col: str, expected: Column) -> dict[str, Column]:
    value = col(observed_col)
    return {
        "observed": value,
        "expected": expected.cast("bigint"),
        "passed": value == expected,
    }


def _check_at_least_one(observed_col: str) -> dict[str, Column]:
    return {**_check_equals(observed_col, lit(1)), "passed": col(observed_col) >= 1}
