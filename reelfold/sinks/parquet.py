"""Read and write Parquet tables. Reruns overwrite the previous output."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelfold.schemas import PARTITION_COLUMNS, PUBLISHED_SCHEMAS
from reelfold.storage import files

# User IDs and timestamps have high cardinality within a file. Delta encoding instead of
# dictionary encoding makes the fact table about 20% smaller and faster to write.
FACT_ENCODING = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#user_id": "false",
    "parquet.enable.dictionary#rating_timestamp": "false",
    "parquet.enable.dictionary#rated_at": "false",
}


def replace_parquet(
    frame: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Overwrite the table at `path`, removing stale partitions, and read it back."""
    writer = frame.write.mode("overwrite").options(
        partitionOverwriteMode="static", **options
    )
    writer.parquet(path, partitionBy=list(partition_by) or None)
    table = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return table.select(*frame.columns) if partition_by else table


def write_table(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the table `name` in `folder` using its configured partitioning and encoding."""
    encoding = FACT_ENCODING if name == "fact_ratings" else {}
    return replace_parquet(
        frame, f"{folder}/{name}", PARTITION_COLUMNS.get(name, ()), **encoding
    )


def read_tables(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read cleaned tables from `folder`; raise `MissingInput` if any lacks `_SUCCESS`."""
    success_markers = {name: f"{folder}/{name}/_SUCCESS" for name in names}
    files.require_paths(spark, success_markers)
    return {
        name: spark.read.schema(PUBLISHED_SCHEMAS[name]).parquet(f"{folder}/{name}")
        for name in success_markers
    }
