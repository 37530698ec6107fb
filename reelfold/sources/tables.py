"""Read the raw inputs, each stored as a Parquet table at `<data_dir>/<name>.parquet`."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from reelfold.schemas import RAW_SCHEMAS
from reelfold.storage import files

# Below this on-disk size per core, a scan leaves cores idle and repartitioning is cheap.
SPREAD_BYTES_PER_CORE = 32 * 1024 * 1024


def raw_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def require_raw(spark: SparkSession, data_dir: str, names: Iterable[str]) -> None:
    """Raise `MissingInput` unless all the named raw tables exist."""
    files.require_paths(spark, {name: raw_path(data_dir, name) for name in names})


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    require_raw(spark, data_dir, [name])
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with one file per row, partitioned for parsing on all cores.

    Parsing costs far more than the compressed size suggests, so small tables are repartitioned.
    Large tables already have enough input splits and are not shuffled.
    """
    documents = read_raw(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    should_repartition = (
        files.get_total_bytes(spark, raw_path(data_dir, name))
        < num_cores * SPREAD_BYTES_PER_CORE
    )
    return documents.repartition(num_cores) if should_repartition else documents
