"""Partition sizing and key salting for stages that adaptive query execution can't size or split."""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from reelfold.storage.scratch import materialize

_SALT_COLUMN = "_salt"
_SALT_COUNT_COLUMN = "_pieces"

# Salt buckets hash to arbitrary partitions, so many small buckets are needed to balance the load.
_SALT_BUCKETS_PER_TASK = 32


def estimate_task_count(
    spark: SparkSession, row_count: float, rows_per_task: int
) -> int:
    """Return a task count that uses every core and gives each task at most `rows_per_task` rows."""
    return max(spark.sparkContext.defaultParallelism, ceil(row_count / rows_per_task))


def estimate_group_count(
    spark: SparkSession, row_count: int, rows_per_group: int
) -> int:
    """Return a hash group count that balances tasks, with at most `rows_per_group` rows each."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(4 * shuffle_partitions, ceil(row_count / rows_per_group))


@dataclass(frozen=True)
class SaltedPartitioning:
    """Hash partitioning on `key` that salts the skewed keys in `hot` to balance partitions.

    Once partitioned, a DataFrame can be joined repeatedly without being shuffled again.
    """

    key: str
    tasks: int
    hot: DataFrame | None

    @classmethod
    def measure(
        cls, df: DataFrame, key: str, rows_per_task: int
    ) -> "SaltedPartitioning":
        """Size the partitions and detect hot keys that would fill at least a quarter of one.

        There can be only about four hot keys per task, which bounds the broadcast size.
        """
        row_count = df.count()
        num_tasks = estimate_task_count(df.sparkSession, row_count, rows_per_task)
        bucket_size = max(row_count // (num_tasks * _SALT_BUCKETS_PER_TASK), 1)
        salt_counts = df.groupBy(key).agg(
            expr(f"count(*) div {bucket_size}").alias(_SALT_COUNT_COLUMN)
        )
        hot_keys = materialize(
            salt_counts.filter(col(_SALT_COUNT_COLUMN) >= _SALT_BUCKETS_PER_TASK // 4)
        )
        return cls(key, num_tasks, None if hot_keys.isEmpty() else broadcast(hot_keys))

    def partition(self, df: DataFrame) -> DataFrame:
        salted = self._salted(df, pmod(xxhash64(*df.columns), _salt_count()))
        return salted.repartition(self.tasks, *self._columns())

    def join(self, partitioned: DataFrame, lookup: DataFrame) -> DataFrame:
        """Left-join a `lookup` with one row per key, replicating only the rows for hot keys."""
        lookup = self._salted(lookup, explode(sequence(lit(0), _salt_count() - 1)))
        return partitioned.join(
            lookup.hint("shuffle_hash"), self._columns(), "left"
        ).drop(_SALT_COLUMN)

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        if self.hot is None:
            return df
        return df.join(self.hot, self.key, "left").select(
            *df.columns, salt.alias(_SALT_COLUMN)
        )

    def _columns(self) -> list[str]:
        return [self.key] if self.hot is None else [self.key, _SALT_COLUMN]


def _salt_count() -> Column:
    return coalesce(_SALT_COUNT_COLUMN, lit(1))
