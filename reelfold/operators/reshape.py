"""DataFrame reshaping helpers shared by several reports."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Apply `union_all`, adding a leading `label_col` that names each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Merge the columns of single-row summaries into one row, computing them in parallel."""
    unioned = union_all(summaries)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def unpivot_summary(
    summary: DataFrame, label_col: str, row_specs: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Unpivot a single-row `summary` into one row per label, including labels with no data."""
    row_structs = [
        struct(
            lit(name).alias(label_col),
            *(value.alias(key) for key, value in values.items())
        )
        for name, values in row_specs.items()
    ]
    return summary.select(inline(array(*row_structs)))


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the minimum row per key, ordered by `value_cols` with nulls treated as smallest."""
    return _select_row_per_key(df, keys, F.min(struct(*value_cols)))


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key, ordered by `value_cols` with nulls treated as smallest."""
    return _select_row_per_key(df, keys, F.max(struct(*value_cols)))


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    # Unlike a ranking window, partial aggregation reduces a hot key's rows before the shuffle.
    return df.groupBy(*keys).agg(agg_expr.alias("chosen")).select(*keys, "chosen.*")
