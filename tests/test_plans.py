"""Test physical plan properties that affect performance on a cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id, xxhash64

from reelfold.operators import audience, catalog, matching
from reelfold.operators.joins import lookup_join
from reelfold.operators.partitioning import SaltedPartitioning
from reelfold.operators.ratings import fact_ratings
from reelfold.plans import transform
from reelfold.plans.mart import Mart
from reelfold.plans.transform import write_fact
from reelfold.queries import deliveries, enrichment, scores, snapshots
from reelfold.session import settings
from reelfold.sources import tables
from reelfold.storage import scratch
from tests.support import assert_same_rows, get_final_plan

# Disable automatic broadcast joins and lower the AQE skew threshold to a few kilobytes.
SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


def make_skewed_df(spark):
    """Return a DataFrame in which one `key` value accounts for a third of the rows."""
    return spark.range(30_000, numPartitions=8).withColumn(
        "key", expr("IF(id % 3 = 0, 0, id)")
    )


def test_rater_profiles_uses_skew_join_for_hot_movie(spark):
    ratings = make_skewed_df(spark).selectExpr(
        "xxhash64(id) user_id", "key movie_id", "rand(1) rating", "id rating_timestamp"
    )
    with settings(spark, SKEW_JOIN_SETTINGS):
        assert "skew=true" in get_final_plan(audience.rater_profiles(ratings))


def test_hot_title_triggers_skew_handling_in_every_join(spark):
    ids = make_skewed_df(spark).withColumn("movie_id", xxhash64("id"))
    movies = ids.selectExpr(
        "movie_id", "key || ' (1999)' title", "md5(string(id)) genres"
    )
    links = ids.selectExpr(
        "movie_id", "string(key) imdb_id", "md5(string(-id)) tmdb_id"
    )
    titles = ids.selectExpr(
        "printf('tt%07d', id) tconst", "'1' start_year", "'9' runtime_minutes"
    )
    title_scores = titles.selectExpr("tconst", "5d average_rating", "1L num_votes")
    with settings(spark, SKEW_JOIN_SETTINGS):
        dimension = catalog.dim_movies(movies, links, titles, title_scores)
        assert get_final_plan(dimension).count("skew=true") == 2
        candidates = matching.match_candidates(
            movies.withColumn("release_year", lit(1999))
        )
        assert "skew=true" in get_final_plan(candidates)


def test_salting_balances_partitions_and_preserves_rows(spark):
    skewed_df = make_skewed_df(spark).union(spark.sql("SELECT -1L, bigint(NULL)"))
    lookup_df = spark.range(20_000).selectExpr("id AS key", "id + 1 AS name")
    partitioning = SaltedPartitioning.measure(skewed_df, "key", rows_per_task=3000)
    assert [row.key for row in partitioning.hot.collect()] == [0]
    no_aqe_settings = {"spark.sql.adaptive.enabled": "false", **SKEW_JOIN_SETTINGS}
    with settings(spark, no_aqe_settings):
        joined_df = partitioning.join(partitioning.partition(skewed_df), lookup_df)
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left").collect())
        partition_sizes = joined_df.groupBy(spark_partition_id()).count()
        assert partition_sizes.agg(F.max("count")).first()[0] < 30_000 / 5


def test_salting_does_not_cap_number_of_hot_keys(spark):
    df = spark.range(100_000).selectExpr("IF(id < 90000, id % 300, id) AS key")
    assert SaltedPartitioning.measure(df, "key", rows_per_task=1000).hot.count() == 300


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="bigint on one side and int"):
        lookup_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


def test_genre_metrics_pushes_down_filters_and_preaggregates_ratings(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(Mart(spark, small_dir).genre_metrics)
    assert "GreaterThan(rating_timestamp,0)" in plan
    assert "ReadSchema: struct<tconst:string,start_year:string>" in plan
    assert "title_ratings" not in plan
    assert re.search(
        r"HashAggregate\(keys=\[movie_id#\w+\], functions=\[partial_count", plan
    )


def test_top_n_query_avoids_global_sort(spark, small_dir):
    plan = get_final_plan(scores.top_rated_movies(spark, small_dir, min_ratings=1))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "query",
    [snapshots.audit_award_files, snapshots.flatten_bindings, enrichment.award_details],
)
def test_awards_and_responses_are_parsed_without_python_udfs(spark, small_dir, query):
    assert not re.search("Python|Arrow|Pandas", get_final_plan(query(spark, small_dir)))


@pytest.mark.parametrize("query", [enrichment.movie_profile, enrichment.match_coverage])
def test_wide_reports_avoid_cross_joins_and_parse_pages_once(spark, small_dir, query):
    plan = get_final_plan(query(spark, small_dir))
    assert not re.search("Cartesian|NestedLoop|Window", plan)
    assert plan.count("MapInArrow") == 1


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of each intermediate table as it is written."""
    plans = []
    original_write = scratch.replace_parquet

    def capture_plan_and_write(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df, *args)

    monkeypatch.setattr(scratch, "replace_parquet", capture_plan_and_write)
    return plans


def test_movie_profile_scans_catalog_once(spark, small_dir, stored_plans):
    with settings(
        spark, {**SKEW_JOIN_SETTINGS, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        plans = get_final_plan(enrichment.movie_profile(spark, small_dir)) + "".join(
            stored_plans
        )
    assert plans.count("movies.parquet") == plans.count("title_basics.parquet") == 1


def test_archives_are_extracted_once_and_never_shuffled(
    spark, small_dir, stored_plans, monkeypatch
):
    monkeypatch.setattr(tables, "SPREAD_BYTES_PER_CORE", 0)
    with settings(spark, SKEW_JOIN_SETTINGS):
        final_plan = get_final_plan(deliveries.read_catalog_csv(spark, small_dir))
    staging_plan, *other_plans = stored_plans
    assert (
        staging_plan.count("MapInArrow") == 1 and "hashpartitioning" not in staging_plan
    )
    assert "hashpartitioning(file_path" not in final_plan.split("BroadcastExchange")[0]
    assert not re.search("content#|MapInArrow", final_plan + "".join(other_plans))


def test_unsorted_ratings_produce_one_file_per_year(spark, tmp_path):
    ratings = spark.range(4000, numPartitions=8).selectExpr(
        "id user_id",
        "1L movie_id",
        "4d rating",
        "1 + id % 5 * 32000000 rating_timestamp",
    )
    assert len(write_fact(fact_ratings(ratings), str(tmp_path)).inputFiles()) == 5


@pytest.mark.parametrize(
    "small_file_rows, shuffles, files", [(100, 0, 40), (101, 1, 5)]
)
def test_write_fact_shuffles_only_to_avoid_small_files(
    spark, tmp_path, monkeypatch, small_file_rows, shuffles, files
):
    plans, original_write = [], transform.write_table

    def capture_plan_and_write(df, *args):
        plans.append(get_final_plan(df))
        return original_write(df, *args)

    monkeypatch.setattr(transform, "write_table", capture_plan_and_write)
    monkeypatch.setattr(transform, "SMALL_FILE_ROWS", small_file_rows, raising=False)
    ratings = spark.range(4000, numPartitions=8).selectExpr(
        "id user_id",
        "1L movie_id",
        "4d rating",
        "1 + id % 5 * 32000000 rating_timestamp",
    )
    stored_df = write_fact(fact_ratings(ratings), str(tmp_path))
    _, *shuffle_subplans = plans[0].split("Exchange")
    assert len(shuffle_subplans) == shuffles and "rated_at" not in "".join(
        shuffle_subplans
    )
    assert len(stored_df.inputFiles()) == files
    assert_same_rows(stored_df.collect(), fact_ratings(ratings).collect())
