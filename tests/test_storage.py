from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reelfold.errors import MissingInput
from reelfold.operators import joins
from reelfold.storage import files, merged, scratch
from reelfold.storage.journal import Journal
from reelfold.storage.merged import MergedTable
from tests.support import make_df, rows


def add_up(counts):
    return counts.groupBy("key").agg(F.sum("count").alias("count"))


def test_materialize_writes_under_shared_root(spark):
    materialized_df = scratch.materialize(spark.range(3))
    root = scratch.get_shared_root(spark).removeprefix("file:")
    assert materialized_df.count() == 3 and all(
        root in path for path in materialized_df.inputFiles()
    )


def test_workspace_cleanup_preserves_only_retained_results(spark):
    def check_paths_exist(paths):
        return [files.exists(spark, path) for path in paths]

    with scratch.Workspace() as workspace:
        original_df = workspace.store(spark.range(3))
        paths = original_df.inputFiles()[:1]
        replacement_df = workspace.replace(original_df, original_df.union(original_df))
        retained_df = workspace.keep(replacement_df.distinct())
        paths += [replacement_df.inputFiles()[0], retained_df.inputFiles()[0]]
        assert check_paths_exist(paths) == [False, True, True]
    assert check_paths_exist(paths) == [False, False, True] and retained_df.count() == 3


def test_broadcast_check_uses_row_size_not_compressed_file_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100_000)
    materialized_df = scratch.materialize(
        spark.range(100).selectExpr("id", "array(repeat('a', 5000)) a")
    )
    assert joins.is_broadcastable(
        materialized_df.select("id")
    ) and not joins.is_broadcastable(materialized_df)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_journal_rejects_conflicting_concurrent_append(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    base_entry = journal.latest()
    journal.append(base_entry, writer="first")
    with pytest.raises(FileExistsError):
        journal.append(base_entry, writer="second")
    assert journal.latest() == {"version": 1, "writer": "first"}


@pytest.mark.parametrize("layered", [False, True])
def test_merge_is_idempotent_with_or_without_layers(spark, tmp_path, layered):
    def open_table():
        return MergedTable(spark, str(tmp_path), add_up, layered)

    with pytest.raises(MissingInput):
        open_table().read()
    for batch_id in range(5):
        batch_df = make_df(spark, "key int, count long", [(0, 1), (batch_id + 1, 1)])
        assert open_table().merge(batch_df, "feed", batch_id)
        assert not open_table().merge(batch_df, "feed", batch_id)
        assert rows(open_table().read()) == [
            (0, batch_id + 1),
            *((k + 1, 1) for k in range(batch_id + 1)),
        ]


def test_compaction_avoids_rewriting_large_layers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merged, "FAN_IN", 2)
    monkeypatch.setattr(merged, "KEPT_STATES", 0)
    table = MergedTable(spark, str(tmp_path), add_up, layered=True)
    layer_history = []
    for batch_id in range(8):
        table.merge(make_df(spark, "key int, count long", [(0, 1)]), "feed", batch_id)
        layer_history.append(Journal(spark, str(tmp_path)).latest()["layers"])
        assert rows(table.read()) == [(0, batch_id + 1)]
    assert [len(layers) for layers in layer_history] == [1, 1, 2, 1, 2, 2, 3, 1]
    assert len({layers[0] for layers in layer_history[3:7]}) == 1


def test_retention_deletes_only_old_versions_from_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merged, "KEPT_STATES", 1)
    batch_df = make_df(spark, "key int, count long", [(0, 1)])
    MergedTable(spark, str(tmp_path), add_up).merge(batch_df, "earlier run")
    (earlier_run_dir,) = (tmp_path / "data").iterdir()
    table = MergedTable(spark, str(tmp_path), add_up)
    for batch_id in range(4):
        previous_df = table.read()
        table.merge(batch_df, "feed", batch_id)
    assert (rows(previous_df), rows(table.read())) == ([(0, 4)], [(0, 5)])
    assert earlier_run_dir.exists() and len(list((tmp_path / "data").iterdir())) == 3
