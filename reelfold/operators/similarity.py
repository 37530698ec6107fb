"""Exact top-k Jaccard similarity between movie audiences.

A self-join on ratings would shuffle one row per user and movie pair. Instead, movies are grouped
into blocks by audience size, and each block pair forms a tile of the co-occurrence matrix. A tile
receives the movie lists of users present in both blocks, counts overlaps in memory, and returns
only each movie's top-k neighbors. A tile of two very popular movies is sharded by user, and the
partial counts are summed.

Diagonal tiles (each block paired with itself) run first. They need no replication and give each
movie a lower bound on its k-th best score, stored as the threshold `floor`. Jaccard can't exceed
the ratio of two audience sizes, so an off-diagonal tile is pruned unless its movies are close
enough in size to meet a threshold, and it returns only the neighbors that do meet it.

Most lists hold only one or two movies, so per-row shuffle overhead would dominate. Users are
therefore hashed into cohorts, and a cohort's lists for one block are shuffled as a single
`packed_lists` row. In that encoding, a movie's `code` is its row number by audience size.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reelfold.operators import packed_lists
from reelfold.operators.joins import with_hash_join_hint, lookup_join
from reelfold.operators.ordering import top_n_per_key, with_row_number
from reelfold.operators.partitioning import estimate_task_count
from reelfold.schemas import LONG, record
from reelfold.storage.scratch import Workspace

# Target block size, in (user, movie) entries and in movies.
BLOCK_ENTRIES = 8_000_000
BLOCK_MOVIES = 32_768

_COHORTS_PER_TASK = 4
_INTERACTIONS_PER_TASK = 1_000_000

_TILE_KEYS = ("low_block", "high_block", "shard")
_OVERLAP_SCHEMA = record(
    movie_id=LONG, similar_movie_id=LONG, audiences=LONG, shared_users=LONG
)

# Prevents floating-point error from pruning a neighbor that would tie for rank k.
_TOLERANCE_FACTOR = 1 - 1e-9

# Threshold for a movie with fewer than k neighbors so far: one shared user is enough to meet it.
_MIN_SCORE_THRESHOLD = 1e-30


def find_similar_movies(
    valid_ratings: DataFrame, k: int = 10, min_audience: int = 100
) -> DataFrame:
    """Find the top `k` Jaccard neighbors of each movie with at least `min_audience` distinct raters."""
    return find_top_k_neighbors(
        valid_ratings.select("user_id", "movie_id"), k, min_audience
    )


def find_top_k_neighbors(
    interactions: DataFrame,
    k: int,
    min_audience: int = 1,
    block_entries: int = BLOCK_ENTRIES,
    block_movies: int = BLOCK_MOVIES,
) -> DataFrame:
    """Compute `find_similar_movies` from (`user_id`, `movie_id`) pairs, counting duplicates once."""
    eligible = _compute_audience_sizes(interactions).filter(
        col("audience") >= min_audience
    )
    indexed_movies = with_row_number(eligible, ["audience", "movie_id"], "code")
    total_entries = indexed_movies.agg(F.sum("audience")).first()[0] or 1
    # Use smaller blocks for small inputs, so that there is a tile for every core.
    cores = interactions.sparkSession.sparkContext.defaultParallelism
    block_entries = min(block_entries, ceil(total_entries / sqrt(2 * cores)))
    block_movies = min(block_movies, packed_lists.CODE_RANGE)
    num_tasks = estimate_task_count(
        interactions.sparkSession, 4 * total_entries, block_entries
    )

    def count_tile_overlaps(
        key: tuple, user_lists: pa.Table, blocks: pa.Table
    ) -> pa.Table:
        low_block, high_block, shard = (part.as_py() for part in key)
        sides = [
            _unpack_block(user_lists, blocks, block)
            for block in {low_block, high_block}
        ]
        return _overlaps(sides, k if shard is None else None)

    def compute_overlaps(
        tiles: DataFrame, tile_keys: DataFrame, movies: DataFrame
    ) -> DataFrame:
        inputs = tiles, _get_tile_movies(tile_keys, movies)
        user_lists, blocks = (
            df.repartition(num_tasks, *_TILE_KEYS).groupBy(*_TILE_KEYS) for df in inputs
        )
        return user_lists.cogroup(blocks).applyInArrow(
            count_tile_overlaps, _OVERLAP_SCHEMA
        )

    def rank_neighbors(overlaps: DataFrame) -> DataFrame:
        summed = overlaps.groupBy(*_OVERLAP_SCHEMA.names[:-1]).agg(
            F.sum("shared_users")
        )
        jaccard = "shared_users / (audiences - shared_users) AS jaccard"
        scored = summed.toDF(*_OVERLAP_SCHEMA.names).selectExpr("*", jaccard)
        order = [desc("jaccard"), "similar_movie_id"]
        return top_n_per_key(scored, "movie_id", order, k)

    with Workspace() as workspace:
        movie_blocks = workspace.store(
            _assign_blocks(indexed_movies, block_entries, block_movies)
        )
        movies = movie_blocks.withColumn("floor", lit(_MIN_SCORE_THRESHOLD))
        user_lists = workspace.store(_build_user_lists(interactions, movies, num_tasks))
        tile_keys = _assign_diagonal_tiles(_plan_block_pairs(user_lists))
        diagonal = workspace.store(
            rank_neighbors(
                compute_overlaps(_build_diagonal_tiles(user_lists), tile_keys, movies)
            )
        )

        thresholds = diagonal.filter(col("place") == k).selectExpr(
            "movie_id", "jaccard AS floor"
        )
        movies = workspace.store(
            movie_blocks.join(thresholds, "movie_id", "left").fillna(
                {"floor": _MIN_SCORE_THRESHOLD}
            )
        )
        user_lists = _with_audience_bounds(user_lists, movies)
        tile_keys = _assign_off_diagonal_tiles(
            _plan_block_pairs(user_lists), user_lists, block_entries
        )
        off_diagonal = compute_overlaps(
            _build_off_diagonal_tiles(user_lists, block_entries, num_tasks),
            tile_keys,
            movies,
        )
        top_k = workspace.keep(
            rank_neighbors(diagonal.select(*_OVERLAP_SCHEMA.names).union(off_diagonal))
        )
    return top_k.select(
        "movie_id", "place", "similar_movie_id", "shared_users", "jaccard"
    )


def _compute_audience_sizes(interactions: DataFrame) -> DataFrame:
    """Count users per movie. Deduplicate after the shuffle so scan tasks don't hold all their rows."""
    num_tasks = estimate_task_count(
        interactions.sparkSession, interactions.count(), _INTERACTIONS_PER_TASK
    )
    key_columns = ["user_id", "movie_id"]
    deduplicated = (
        interactions.select(*key_columns)
        .repartition(num_tasks, *key_columns)
        .distinct()
    )
    return deduplicated.groupBy("movie_id").agg(count("*").alias("audience"))


def _assign_blocks(
    indexed_movies: DataFrame, block_entries: int, block_movies: int
) -> DataFrame:
    """Assign each movie a `block` in order of audience size. An oversized movie gets its own.

    Audience sizes that sum to n have fewer than sqrt(2n) distinct values; only those are sorted.
    """
    weight = greatest("audience", lit(ceil(block_entries / block_movies)))
    running_window = Window.orderBy("audience")
    histogram = indexed_movies.groupBy("audience").count().withColumn("weight", weight)
    histogram = histogram.withColumns(
        {
            "filled": F.sum(weight * col("count")).over(running_window),
            "last": F.sum("count").over(running_window),
        }
    )
    block = f"(filled - (last - code) * weight - 1) div {block_entries} AS block"
    return lookup_join(indexed_movies, histogram, ["audience"]).selectExpr(
        *indexed_movies.columns, block
    )


def _build_user_lists(
    interactions: DataFrame, movies: DataFrame, num_tasks: int = 1
) -> DataFrame:
    """Pack users' movie lists by cohort and block, and add the block's audience bounds (`reach`)."""
    codes = with_hash_join_hint(movies.select("movie_id", "block", "code"))
    cohort = pmod(xxhash64("user_id"), lit(_COHORTS_PER_TASK * num_tasks)).alias(
        "cohort"
    )
    encoded = lookup_join(interactions, codes, ["movie_id"], "inner")
    cohorts = encoded.select(cohort, "user_id", "block", "code").repartition(
        num_tasks, "cohort"
    )
    user_lists = cohorts.groupBy("cohort").applyInArrow(
        packed_lists.pack, packed_lists.LIST_SCHEMA
    )
    return _with_audience_bounds(user_lists, movies)


def _with_audience_bounds(user_lists: DataFrame, movies: DataFrame) -> DataFrame:
    """Set `reach` to the audience size bounds of a block's movies and their candidate neighbors."""
    threshold = col("floor") * _TOLERANCE_FACTOR
    bounds = struct(
        F.min("audience").alias("smallest"),
        F.max("audience").alias("largest"),
        F.min(col("audience") * threshold).alias("wants_from"),
        F.max(col("audience") / threshold).alias("wants_to"),
    )
    block_bounds = movies.groupBy("block").agg(bounds.alias("reach"))
    return user_lists.drop("reach").join(broadcast(block_bounds), "block")


def _build_diagonal_tiles(user_lists: DataFrame) -> DataFrame:
    copy_lists = partial(packed_lists.copies, own_block=True)
    return _assign_diagonal_tiles(
        user_lists.drop("reach").mapInArrow(copy_lists, packed_lists.REPLICA_SCHEMA)
    )


def _build_off_diagonal_tiles(
    user_lists: DataFrame, block_entries: int, num_tasks: int
) -> DataFrame:
    """Replicate each list once for every other list of the same user it must be compared with.

    Lists are repartitioned before replication to spread a heavy user's work across many tasks.
    """
    repartitioned = user_lists.drop("reach").repartition(num_tasks, "cohort", "block")
    replicas = repartitioned.mapInArrow(
        partial(packed_lists.copies, own_block=False), packed_lists.REPLICA_SCHEMA
    )
    return _assign_off_diagonal_tiles(replicas, user_lists, block_entries)


def _plan_block_pairs(user_lists: DataFrame) -> DataFrame:
    """Enumerate each cohort's block pairs without replicating the lists."""
    return user_lists.select(
        "cohort", "block", explode("other_blocks").alias("other_block")
    )


def _assign_diagonal_tiles(block_pairs: DataFrame) -> DataFrame:
    diagonal = block_pairs.filter("block = other_block")
    return diagonal.selectExpr(
        "block AS low_block", "block AS high_block", "bigint(NULL) AS shard", "*"
    )


def _assign_off_diagonal_tiles(
    block_pairs: DataFrame, user_lists: DataFrame, block_entries: int
) -> DataFrame:
    """Prune off-diagonal `block_pairs` by their audience bounds and add tile keys to the rest."""
    off_diagonal = block_pairs.filter("block != other_block").selectExpr(
        "*",
        "least(block, other_block) AS low_block",
        "greatest(block, other_block) AS high_block",
    )
    for side in ("low", "high"):
        bounds = (
            user_lists.select("block", "reach").distinct().toDF(f"{side}_block", side)
        )
        off_diagonal = off_diagonal.join(broadcast(bounds), f"{side}_block")
    within_bounds = "low.wants_to >= high.smallest OR high.wants_from <= low.largest"
    # Only a movie with its own block can have an audience larger than `block_entries`.
    num_shards = F.ceil(col("low.largest") / block_entries)
    shard = when(num_shards > 1, col("cohort") % num_shards).alias("shard")
    return off_diagonal.filter(within_bounds).select(
        "low_block", "high_block", shard, *block_pairs.columns
    )


def _get_tile_movies(tile_keys: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the `movies` in each block of each tile, sorted by code."""
    sorted_movies = sort_array(
        collect_list(struct("code", "movie_id", "audience", "floor"))
    )
    blocks = movies.groupBy("block").agg(sorted_movies.alias("movies"))
    return (
        tile_keys.select(*_TILE_KEYS, "block")
        .distinct()
        .join(blocks.hint("merge"), "block")
    )


def _unpack_block(
    user_lists: pa.Table, blocks: pa.Table, block: int
) -> tuple[np.ndarray, ...]:
    """Return a block's movie IDs, audiences, thresholds, per-entry movie indices and list lengths."""
    movies = blocks["movies"][blocks["block"].to_pylist().index(block)].values
    codes, *movie_columns = (column.to_numpy() for column in movies.flatten())
    return *movie_columns, *packed_lists.unpack(user_lists, block, codes[0])


def _overlaps(sides: list[tuple], k: int | None) -> pa.Table:
    """Count shared users per movie pair in a tile, which has one side if diagonal and two if not.

    If `k` is given, return at most the top `k` neighbors per movie, and none below its threshold.
    """
    results = [np.empty((len(_OVERLAP_SCHEMA), 0), np.int64)]
    for anchor_side, neighbor_side in zip(sides, reversed(sides)):
        results += _top_k_by_anchor(anchor_side, neighbor_side, k)
    return pa.table(list(np.concatenate(results, axis=1)), names=_OVERLAP_SCHEMA.names)


def _top_k_by_anchor(
    anchor_side: tuple, neighbor_side: tuple, k: int | None
) -> Iterator[np.ndarray]:
    """Yield each anchor's top neighbors. Both sides must list the same users in the same order."""
    *anchor_columns, anchor_indices, anchors_per_user = anchor_side
    neighbor_ids, audiences, _, neighbor_indices, neighbors_per_user = neighbor_side
    end_offsets = np.cumsum(neighbors_per_user)
    anchor_order = np.argsort(anchor_indices, kind="stable")
    users_by_anchor = np.split(
        np.repeat(np.arange(len(end_offsets)), anchors_per_user)[anchor_order],
        np.cumsum(np.bincount(anchor_indices))[:-1],
    )
    for anchor_id, audience, threshold, users in zip(*anchor_columns, users_by_anchor):
        threshold = _MIN_SCORE_THRESHOLD if k is None else threshold * _TOLERANCE_FACTOR
        # Compute the positions of these users' neighbor entries, vectorized to avoid a loop.
        sizes = neighbors_per_user[users]
        positions = np.repeat(end_offsets[users] - np.cumsum(sizes), sizes) + np.arange(
            sizes.sum()
        )
        overlaps = np.bincount(neighbor_indices[positions])
        candidates = np.flatnonzero(overlaps >= ceil(threshold * audience))
        jaccard = overlaps[candidates] / (
            audience + audiences[candidates] - overlaps[candidates]
        )
        is_eligible = (jaccard >= threshold) & (neighbor_ids[candidates] != anchor_id)
        if is_eligible.any():
            candidates = candidates[is_eligible]
            top_k = candidates[
                _top_k_indices(jaccard[is_eligible], neighbor_ids[candidates], k)
            ]
            pairs = np.full(len(top_k), anchor_id), neighbor_ids[top_k]
            yield np.array([*pairs, audience + audiences[top_k], overlaps[top_k]])


def _top_k_indices(
    scores: np.ndarray, tiebreaker: np.ndarray, k: int | None
) -> np.ndarray:
    """Return the indices of the `k` highest scores, breaking ties by ascending `tiebreaker`."""
    if k is None or len(scores) <= k:
        return np.arange(len(scores))
    candidates = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return candidates[np.lexsort((tiebreaker[candidates], -scores[candidates]))[:k]]
