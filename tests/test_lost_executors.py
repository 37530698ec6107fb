"""Test that multi-step jobs return the same rows when all executors are lost after each step."""

import pytest

from reelfold.queries import enrichment, models, snapshots, updates
from reelfold.session import settings
from reelfold.storage import scratch
from tests.support import assert_same_rows, rows


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle outputs and cached partitions to simulate losing every executor."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "query",
    [
        models.debiased_movie_scores,
        enrichment.duplicate_movie_groups,
        snapshots.export_entities_csv,
        updates.title_score_history,
    ],
)
def test_job_recovers_from_checkpoints_after_executor_loss(
    spark, small_dir, monkeypatch, query
):
    expected = rows(query(spark, small_dir))
    original_write = scratch.replace_parquet
    losses = []

    def write_then_lose_executors(*args):
        stored_df = original_write(*args)
        losses.append(simulate_executor_loss(spark))
        return stored_df

    monkeypatch.setattr(scratch, "replace_parquet", write_then_lose_executors)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(query(spark, small_dir), expected)
    assert losses
