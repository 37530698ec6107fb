"""Row numbering, ranking and top-N operators that never move unbounded input to one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
)

from reelfold.functions import ColumnOrName
from reelfold.operators.joins import lookup_join
from reelfold.storage.scratch import materialize


def top_n(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the first `n` rows by `order_by`, with a leading 1-based `place` column."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def top_n_per_key(
    df: DataFrame, key: str, order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the `top_n` rows per key. Spark limits each task to `n` per key before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a global 1-based row number by `order_by`, using a distributed sort.

    End `order_by` with a unique column to break ties and let a hot key span several tasks.
    """
    return number_rows_by_chunk(df.orderBy(*order_by), spark_partition_id(), output_col)


def with_row_number_per_key(
    df: DataFrame, key: str, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Number rows from 1 within each non-null `key`. Unlike in a window, a key may span tasks."""
    numbered = with_row_number(df, [key, *order_by], output_col)
    key_offsets = numbered.groupBy(key).agg(F.min(output_col).alias("_start"))
    row_number = (col(output_col) - col("_start") + 1).alias(output_col)
    return lookup_join(numbered, key_offsets, [key]).select(*df.columns, row_number)


def number_rows_by_chunk(
    df: DataFrame, chunk_id: Column, output_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Number rows from 1 within each group, ordered by `chunk_id` and then position in the chunk.

    A chunk is a partition or an unsplit file, so one task reads its rows consecutively. Local IDs
    are materialized before counting, which keeps them valid if an executor is lost.
    The running total processes only one row per chunk.
    """
    indexed = materialize(
        df.withColumns({"_chunk": chunk_id, "_local": monotonically_increasing_id()})
    )
    chunk_keys = [*group_cols, "_chunk"]
    chunk_stats = indexed.groupBy(*chunk_keys).agg(
        count("*").alias("rows"), F.max("_local").alias("last")
    )
    running_total = F.sum("rows").over(
        Window.partitionBy(*group_cols).orderBy("_chunk")
    )
    offsets = chunk_stats.select(
        *chunk_keys, (running_total - col("last")).alias("_shift")
    )
    joined = indexed.join(broadcast(offsets), chunk_keys)
    return joined.select(*df.columns, (col("_local") + col("_shift")).alias(output_col))


def with_count_rank(df: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Add a rank by descending `count_col`. As with SQL RANK, ties share a rank and leave gaps.

    Only distinct counts are sorted; counts that sum to n have fewer than sqrt(2n) distinct values.
    """
    histogram = df.groupBy(count_col).agg(count("*").alias("rows"))
    preceding_rows = F.sum("rows").over(Window.orderBy(desc(count_col))) - col("rows")
    ranks = histogram.select(
        count_col, (preceding_rows + 1).cast("int").alias(output_col)
    )
    return lookup_join(df, ranks, [count_col]).select(*df.columns, output_col)
