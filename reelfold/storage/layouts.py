"""Storage layouts for Parquet directories that are later read as one table."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelfold.storage import files


class PlainLayout:
    def write(self, rows: DataFrame, folder: str) -> None:
        rows.write.parquet(folder)

    def read(
        self, spark: SparkSession, schema: StructType, paths: Sequence[str]
    ) -> DataFrame:
        return spark.read.schema(schema).parquet(*paths)


@dataclass(frozen=True)
class PartitionedLayout:
    """Partitions data by `column`, rebalancing to keep the file count per partition low."""

    column: str
    options: Mapping[str, str] = field(default_factory=dict)

    def write(self, rows: DataFrame, folder: str) -> None:
        writer = rows.hint("rebalance", self.column).write.options(**self.options)
        writer.parquet(folder, partitionBy=self.column)

    def read(
        self, spark: SparkSession, schema: StructType, paths: Sequence[str]
    ) -> DataFrame:
        dfs = (spark.read.schema(schema).parquet(path) for path in paths)
        return reduce(DataFrame.union, dfs).select(*schema.names)


@dataclass(frozen=True)
class BucketedLayout:
    """Buckets data by `keys`, so that grouping by them across directories needs no shuffle.

    Spark reads bucketing metadata only from the catalog, so the directories are temporarily
    registered as an external table.
    """

    keys: Sequence[str]
    buckets: int

    def write(self, rows: DataFrame, folder: str) -> None:
        spark = rows.sparkSession
        writer = rows.repartition(self.buckets, *self.keys).write.bucketBy(
            self.buckets, *self.keys
        )
        with _temporary_table_name(spark) as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=files.qualify_path(spark, folder)
            )

    def read(
        self, spark: SparkSession, schema: StructType, paths: Sequence[str]
    ) -> DataFrame:
        """Read sibling directories in a single scan.

        A union is unsafe: Spark 4.1 treats it as bucketed too and aggregates each scan separately.
        """
        parent_dir = files.qualify_path(spark, paths[0].rpartition("/")[0])
        dir_names = ",".join(path.rpartition("/")[2] for path in paths)
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"""CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet LOCATION :folder
                    CLUSTERED BY ({", ".join(self.keys)}) INTO {self.buckets} BUCKETS""",
                {"folder": f"{parent_dir}/{{{dir_names}}}"},
            )
            return spark.table(table_name)


Layout = PlainLayout | PartitionedLayout | BucketedLayout


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"reelfold_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
