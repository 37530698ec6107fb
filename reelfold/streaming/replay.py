"""Backfill a streaming job from a stored table."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, floor, least, lit

from reelfold.schemas import RAW_SCHEMAS
from reelfold.storage import files
from reelfold.streaming.job import StreamJob


def replay(
    job: StreamJob, path: str, batches_per_run: Sequence[int] = (2, 1)
) -> DataFrame:
    """Replay the Parquet table at `path` through `job` in batches and return the job's result.

    `batches_per_run` sets how many batches each run processes before the query is stopped and
    restarted from its checkpoint. Rows are batched by position within their source file to
    preserve arrival order. Batches are staged under the job's root so that an interrupted replay
    can resume.
    """
    spark = job.spark
    num_batches = sum(batches_per_run)
    files.require_paths(spark, {job.source: path})
    source_df = spark.read.schema(RAW_SCHEMAS[job.source]).parquet(path)
    staging_dir, landing_dir, marker_path = (
        f"{job.root}/backfill/{n}" for n in ("waiting", "landing", "cut")
    )
    signature = f"{files.qualify_path(spark, path)} {files.fingerprint(spark, path)} {num_batches}"
    if not files.exists(spark, marker_path) and not files.exists(
        spark, f"{job.root}/progress"
    ):
        _write_batches(source_df, num_batches, staging_dir)
        files.make_folder(spark, landing_dir)
        files.create_text_atomically(spark, marker_path, signature)
    if (
        not files.exists(spark, marker_path)
        or files.read_text(spark, marker_path) != signature
    ):
        raise FileExistsError(
            f"{job.root} was fed other rows; a replay could count some twice"
        )

    batch_ids = iter(range(num_batches))
    for run_batch_count in batches_per_run:
        query = job.start(landing_dir)
        try:
            for _ in range(run_batch_count):
                partition = f"batch={next(batch_ids)}"
                if not files.exists(spark, f"{landing_dir}/{partition}"):
                    if not files.exists(spark, f"{staging_dir}/{partition}"):
                        source_df.limit(0).write.parquet(f"{staging_dir}/{partition}")
                    files.move(
                        spark,
                        f"{staging_dir}/{partition}",
                        f"{landing_dir}/{partition}",
                    )
                query.processAllAvailable()
        finally:
            query.stop()
    return job.read()


def _write_batches(df: DataFrame, num_batches: int, output_dir: str) -> None:
    """Write `df` partitioned by batch, with enough files per batch to use every core."""
    row_index = col("_metadata.row_index")
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_rows, num_files = df.agg(count("*"), count_if(row_index == 0)).first()
    relative_position = row_index * num_files / max(num_rows, 1)
    batch_id = least(floor(relative_position * num_batches), lit(num_batches - 1))
    writer = (
        df.withColumn("batch", batch_id).write.mode("overwrite").partitionBy("batch")
    )
    writer.option(
        "maxRecordsPerFile", ceil(num_rows / num_batches / parallelism)
    ).parquet(output_dir)
