"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reelfold.session import settings
from reelfold.sinks.parquet import replace_parquet
from reelfold.storage import files

_LOCAL_ROOT_KEY = "spark.reelfold.localScratchDir"

# Shuffle files are no longer needed once a step is materialized, but would otherwise remain until
# the next garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_root(spark: SparkSession) -> str:
    """Return the root directory shared by all executors.

    It may be unset only in local mode, which falls back to a temporary directory deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    if not spark.conf.get(_LOCAL_ROOT_KEY, None):
        local_root = "file:" + tempfile.mkdtemp(prefix="reelfold-")
        _remove_at_exit(spark, local_root)
        spark.conf.set(_LOCAL_ROOT_KEY, local_root)
    return spark.conf.get(_LOCAL_ROOT_KEY)


def resolve_output_folder(spark: SparkSession, chosen: str | None, label: str) -> str:
    """Return `chosen` if set, otherwise a unique output path under the shared root."""
    return chosen or f"{get_shared_root(spark)}/reelfold/{label}-{uuid4().hex}"


def create_temporary_folder(spark: SparkSession) -> str:
    """Create a shared temporary directory that is deleted when the application exits."""
    temp_dir = resolve_output_folder(spark, None, "scratch")
    files.make_folder(spark, temp_dir)
    _remove_at_exit(spark, temp_dir)
    return temp_dir


def materialize(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `frame` to temporary Parquet files and return a DataFrame that reads them.

    The result survives executor loss, has no lineage, supports column pruning, and gives the
    optimizer accurate size statistics.
    """
    return replace_parquet(
        frame, f"{create_temporary_folder(frame.sparkSession)}/rows", partition_by
    )


class Workspace:
    """Context manager that tracks a job's intermediate tables and deletes them on exit.

    The job's result must not depend on these tables, so pass it through `keep` before returning it.
    """

    def __init__(self) -> None:
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._folders)

    def store(self, frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize an intermediate result and track it for cleanup."""
        temp_dir = create_temporary_folder(frame.sparkSession)
        with settings(frame.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
            stored = replace_parquet(frame, f"{temp_dir}/rows", partition_by)
        self._folders[stored] = temp_dir
        return stored

    def replace(self, stored: DataFrame, replacement: DataFrame) -> DataFrame:
        """Materialize `replacement`, then release the `stored` table it was derived from."""
        replacement = self.store(replacement)
        self.release(stored)
        return replacement

    def release(self, *stored: DataFrame) -> None:
        """Delete tables returned by `store` without waiting for the context to exit."""
        for df in stored:
            fs, hadoop_path = files.resolve_hadoop_path(
                df.sparkSession, self._folders.pop(df)
            )
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)

    def keep(self, frame: DataFrame) -> DataFrame:
        """Return `frame` as a materialized table that is retained until the application exits."""
        stored = frame if frame in self._folders else self.store(frame)
        del self._folders[stored]
        return stored


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` for the duration of a `with` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def _remove_at_exit(spark: SparkSession, own_folder: str) -> None:
    fs, hadoop_path = files.resolve_hadoop_path(spark, own_folder)
    fs.deleteOnExit(hadoop_path)
