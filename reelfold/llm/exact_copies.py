"""Exact duplicate detection with a two-pass Bloom filter.

The first pass marks the filter bits set by more than one row. In the second, a row with any
unmarked bit is guaranteed to be unique and skips the shuffle. Only the remaining candidates are
shuffled, as digests without their text.
"""

from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    sha2,
    xxhash64,
)

from reelfold.llm import corpus
from reelfold.llm.arrays import mark_run_starts, mix64
from reelfold.llm.batches import ColumnBatch, map_batches
from reelfold.llm.words import WHITESPACE_PATTERN
from reelfold.operators.joins import lookup_join
from reelfold.operators.reshape import union_all
from reelfold.storage.scratch import Workspace

# These settings give a false positive rate (unique rows shuffled) of about 1 in 400.
_BITS_PER_ROW = 16
_NUM_BLOOM_HASHES = 4

_MAX_FILTERS = 64
_SEGMENT_BYTES = 16 * 1024
_BLOOM_FILTER_SCHEMA = "segment int, seen binary, again binary"


def mark_exact_duplicates(
    docs: DataFrame, rows_per_filter: int = 32_000_000
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every input row.

    Texts are compared in full, ignoring ASCII whitespace; null is treated as empty. Each duplicate
    group keeps the row with the most characters, breaking ties by smallest `doc_id`, nulls last.
    Identical rows each count toward `group_size`, and exactly one row per group is `kept`. Other
    columns are ignored, and empty input gives an empty result.

    Each filter uses 2 bytes per row and is broadcast. To bound its size, inputs with more than
    `rows_per_filter` rows are partitioned by digest across up to 64 filters. Beyond that the filters
    saturate and more unique rows are shuffled, but the result is the same.
    """
    digests = corpus.select_id_and_text(docs).select(
        "doc_id",
        sha2(regexp_replace("text", f"{WHITESPACE_PATTERN}+", ""), 256).alias(
            "text_sha256"
        ),
        length("text").alias("n_chars"),
        monotonically_increasing_id().alias("row"),
    )
    with Workspace() as workspace:
        digests = workspace.store(digests)
        num_rows = digests.count()
        shards = [digests]
        if (num_shards := min(ceil(num_rows / rows_per_filter), _MAX_FILTERS)) > 1:
            shard_id = pmod(F.hash("text_sha256"), lit(num_shards))
            partitioned = workspace.store(
                digests.withColumn("share", shard_id), ["share"]
            )
            shards = [
                partitioned.filter(col("share") == n).drop("share")
                for n in range(num_shards)
            ]
        capacity = min(num_rows // len(shards), rows_per_filter)
        flagged = [
            workspace.keep(_flag_candidate_duplicates(shard, capacity))
            for shard in shards
        ]
    flagged = union_all(flagged)

    unique = flagged.filter("NOT suspect").selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "text_sha256"
    )
    candidates = flagged.filter("suspect")
    groups = candidates.groupBy("text_sha256").agg(
        expr("min(struct(-n_chars, doc_id IS NULL, doc_id, row)) AS best"),
        count("*").alias("group_size"),
    )
    resolved = lookup_join(candidates, groups, ["text_sha256"], "inner").selectExpr(
        "doc_id", "best.doc_id", "group_size", "row = best.row", "text_sha256"
    )
    return unique.union(resolved)


def _flag_candidate_duplicates(digests: DataFrame, capacity: int) -> DataFrame:
    """Add a `suspect` column that is true for all duplicate digests and a few false positives."""
    num_segments = max(ceil(capacity * _BITS_PER_ROW / (8 * _SEGMENT_BYTES)), 1)
    key = xxhash64("text_sha256")
    duplicate_filter = _build_duplicate_filter(
        digests.select(key.alias("key")), num_segments
    )
    broadcast_filter = digests.sparkSession.sparkContext.broadcast(duplicate_filter)

    @arrow_udf("boolean")
    def is_candidate(keys: pa.Array) -> pa.Array:
        return pa.array(
            _test_bits(
                broadcast_filter.value, _get_bit_positions(keys, num_segments)
            ).all(axis=0)
        )

    return digests.withColumn("suspect", is_candidate(key))


def _build_duplicate_filter(keys: DataFrame, num_segments: int) -> np.ndarray:
    """Build a partial filter in each task, then merge the filters by segment in parallel."""

    def build_partial_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[ColumnBatch]:
        seen, repeated = np.zeros((2, num_segments, _SEGMENT_BYTES), np.uint8)
        for batch in batches:
            positions = np.sort(
                _get_bit_positions(batch["key"], num_segments), axis=None
            )
            _set_bits(
                repeated.ravel(),
                positions[
                    ~mark_run_starts(positions) | _test_bits(seen.ravel(), positions)
                ],
            )
            _set_bits(seen.ravel(), positions)
        yield _rows(
            {n: (seen[n], repeated[n]) for n in np.flatnonzero(seen.any(axis=1))}
        )

    def merge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        merged = defaultdict(lambda: np.zeros((2, _SEGMENT_BYTES), np.uint8))
        for batch in batches:
            for row in batch.to_pylist():
                seen, repeated = merged[row["segment"]]
                partial_seen = np.frombuffer(row["seen"], np.uint8)
                repeated |= np.frombuffer(row["again"], np.uint8) | (
                    seen & partial_seen
                )
                seen |= partial_seen
        yield _rows(merged)

    partial_filters = map_batches(
        keys, build_partial_filter, _BLOOM_FILTER_SCHEMA
    ).repartition("segment")
    bitmap = np.zeros((num_segments, _SEGMENT_BYTES), np.uint8)
    for row in (
        map_batches(partial_filters, merge_segments, _BLOOM_FILTER_SCHEMA)
        .drop("seen")
        .toArrow()
        .to_pylist()
    ):
        bitmap[row["segment"]] = np.frombuffer(row["again"], np.uint8)
    return bitmap.ravel()


def _rows(segments: dict) -> ColumnBatch:
    return {
        "segment": list(segments),
        "seen": [seen.tobytes() for seen, _ in segments.values()],
        "again": [repeated.tobytes() for _, repeated in segments.values()],
    }


def _get_bit_positions(keys: pa.Array, num_segments: int) -> np.ndarray:
    """Return the filter bit positions of each key, with one row per hash function."""
    probes = (
        keys.to_numpy().view(np.uint64)
        + np.arange(_NUM_BLOOM_HASHES, dtype=np.uint64)[:, None]
    )
    return (mix64(probes) % (8 * _SEGMENT_BYTES * num_segments)).view(np.int64)


def _test_bits(bitmap: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return (bitmap[positions >> 3] >> (positions & 7)) & 1 == 1


def _set_bits(bitmap: np.ndarray, positions: np.ndarray) -> None:
    np.bitwise_or.at(bitmap, positions >> 3, (1 << (positions & 7)).astype(np.uint8))
