"""Join strategies for inputs with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bitwise_not,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    StringType,
    StructType,
)

from reelfold.operators.partitioning import estimate_task_count

BROADCAST_BYTES = 32 * 1024 * 1024

_JOIN_KEY_COLUMN = "_own_key"
_PAIRS_PER_TASK = 50_000_000


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join `rows` to `lookup` so that adaptive query execution (AQE) can split hot keys.

    Spark broadcasts `lookup` if it is small at runtime. Otherwise it splits a skewed partition of
    `rows` across tasks, but only if both sides come directly from a shuffle and nothing downstream
    relies on their partitioning. An aggregation or another join on the same key prevents that,
    leaving the hot key in one task. Joining on a key derived from `on` gives the join its own
    partitioning. `how` must be "inner" or one of the left join types.
    """
    for key in on:
        left_type, right_type = (
            side.schema[key].dataType.simpleString() for side in (rows, lookup)
        )
        if left_type != right_type:
            raise TypeError(
                f"join key {key} is {left_type} on one side and {right_type} on the other"
            )
    if len(on) == 1 and isinstance(rows.schema[on[0]].dataType, IntegralType):
        # The bitwise complement can replace the key, preserving Spark's single-integer fast path.
        derived_key, extra_keys = bitwise_not(on[0]), []
    else:
        derived_key, extra_keys = xxhash64(*on), list(on)
    left, right = (
        side.withColumn(_JOIN_KEY_COLUMN, derived_key) for side in (rows, lookup)
    )
    right = right if extra_keys else right.drop(*on)
    return left.join(right, [_JOIN_KEY_COLUMN, *extra_keys], how).drop(_JOIN_KEY_COLUMN)


def is_broadcastable(stored: DataFrame) -> bool:
    """Return whether a materialized table's estimated uncompressed size fits in `BROADCAST_BYTES`.

    File sizes are not used because compression makes them an underestimate.
    """
    row_bytes = sum(
        _estimate_bytes(stored[field.name], field.dataType) for field in stored.schema
    )
    return (stored.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it `is_broadcastable`, else leave it as is."""
    return broadcast(stored) if is_broadcastable(stored) else stored


def with_hash_join_hint(stored: DataFrame) -> DataFrame:
    """Add a broadcast or shuffle hash join hint to a materialized lookup table.

    The probe side is streamed without sorting, so each task holds only its share of the lookup
    table in memory, regardless of how many rows a hot key has.
    """
    return (
        broadcast(stored) if is_broadcastable(stored) else stored.hint("shuffle_hash")
    )


def tiled_join(left: DataFrame, right: DataFrame, key: str, tile: int) -> DataFrame:
    """Run a salted many-to-many inner join of two materialized tables on `key`.

    AQE detects skew by input bytes, so it misses keys with few rows but a large fan-out. Each key's
    rows are salted into buckets of up to about `tile` rows per side, and the bucket pairs are
    distributed across tasks. A filter on the result is pushed into the join. `key` must be the
    only column the two sides share.
    """
    tagged_keys = left.select(key, lit(True).alias("_left")).union(
        right.select(key, lit(False))
    )
    key_counts = tagged_keys.groupBy(key).agg(
        count_if("_left").alias("_rows"), count_if(~col("_left")).alias("_columns")
    )
    key_counts = key_counts.filter("_rows > 0 AND _columns > 0")
    pair_count = (
        key_counts.agg(F.sum(col("_rows").cast("double") * col("_columns"))).first()[0]
        or 0
    )
    num_partitions = estimate_task_count(left.sparkSession, pair_count, _PAIRS_PER_TASK)
    bucket_counts = key_counts.withColumns(
        {side: ceil(col(side) / tile) for side in ("_rows", "_columns")}
    )

    def salt_and_repartition(
        rows: DataFrame, salt_column: str, replica_column: str
    ) -> DataFrame:
        salt_exprs = {
            salt_column: pmod(xxhash64(*rows.columns), col(salt_column)),
            replica_column: explode(sequence(lit(0), col(replica_column) - 1)),
        }
        salted = lookup_join(rows, bucket_counts, [key], "inner").withColumns(
            salt_exprs
        )
        return salted.repartition(num_partitions, *bucket_counts.columns)

    salted_left = salt_and_repartition(left, "_rows", "_columns")
    salted_right = salt_and_repartition(right, "_columns", "_rows")
    return salted_left.join(salted_right.hint("merge"), bucket_counts.columns).drop(
        "_rows", "_columns"
    )


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size in bytes of `value` in Spark's row format."""
    word_size = lit(8).cast("long")
    if isinstance(kind, StringType | BinaryType):
        size = word_size + octet_length(value)
    elif isinstance(kind, ArrayType):
        size = aggregate(
            value,
            word_size,
            lambda acc, item: acc + _estimate_bytes(item, kind.elementType),
        )
    elif isinstance(kind, StructType):
        size = sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            word_size,
        )
    else:
        size = word_size
    return coalesce(size, word_size)
