"""Paginated rank generation for many keys at once, to an arbitrary depth per key.

The `depth` column holds each key's maximum rank. Ranks are processed in pages, so no row ever holds
more than one page of them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    posexplode,
    size,
    sort_array,
)

from reelfold.operators.ordering import top_n_per_key

PAGE_RANKS = 1024


def explode_ranks(keys_df: DataFrame) -> DataFrame:
    """Return one row per `rank` from 1 to each key's `depth`. Suited to a few high-depth keys."""
    pages = _explode_pages(keys_df).repartition(
        keys_df.sparkSession.sparkContext.defaultParallelism
    )
    return pages.select(*keys_df.columns, explode(_page_rank_sequence()).alias("rank"))


def get_first_available_ranks(
    keys_df: DataFrame, used_ranks: DataFrame, key: str, count: int
) -> DataFrame:
    """Return each key's first `count` ranks not in `used_ranks`, numbered from 1 in `place`."""
    page = expr(f"(rank - 1) div {PAGE_RANKS}").alias("page")
    used_ranks = used_ranks.groupBy(key, page).agg(collect_set("rank").alias("taken"))
    available_ranks = array_except(_page_rank_sequence(), coalesce("taken", array()))
    pages = (
        _explode_pages(keys_df)
        .join(used_ranks, [key, "page"], "left")
        .select(
            *keys_df.columns, "page", F.slice(available_ranks, 1, count).alias("ranks")
        )
    )
    first_pages = top_n_per_key(pages, key, [size("ranks") == 0, "page"], count)
    ranks = F.slice(sort_array(flatten(collect_list("ranks"))), 1, count)
    ranks_by_key = first_pages.groupBy(*keys_df.columns).agg(ranks.alias("ranks"))
    numbered = ranks_by_key.select(
        *keys_df.columns, posexplode("ranks").alias("place", "rank")
    )
    return numbered.withColumn("place", col("place") + 1)


def _explode_pages(keys_df: DataFrame) -> DataFrame:
    return keys_df.withColumn(
        "page", expr(f"explode(sequence(0L, (depth - 1) div {PAGE_RANKS}))")
    )


def _page_rank_sequence() -> Column:
    return expr(
        f"sequence(page * {PAGE_RANKS} + 1, least((page + 1) * {PAGE_RANKS}, depth))"
    )
