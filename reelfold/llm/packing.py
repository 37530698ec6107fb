"""Pack documents into training sequences, splitting only those longer than a sequence.

Each partition is packed with best-fit decreasing, and its sequence count is checked against a lower
bound. Partitions that exceed their bound have documents reshuffled and repacked.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from reelfold.llm import corpus
from reelfold.llm.arrays import offsets_of, concat_ranges
from reelfold.llm.batches import (
    ColumnBatch,
    to_binary_array,
    map_groups,
    map_text_batches,
)
from reelfold.llm.bins import best_fit_decreasing, bin_count_lower_bound
from reelfold.llm.encoding import Encoder
from reelfold.operators.reshape import union_all
from reelfold.storage.scratch import Workspace

MAX_SEQUENCE_LENGTH = 2048

_PLACEMENT_COLUMNS = (
    "sequence_id",
    "offset",
    "partition_id",
    "partition_sequences",
    "partition_bound",
)
_PIECE_COLUMNS = ("key", "doc_id", "piece", "length")
_PACKED_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in (*_PIECE_COLUMNS, *_PLACEMENT_COLUMNS)),
        "settled boolean",
    ]
)


def split_into_pieces(
    docs: DataFrame, encoder: Encoder, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (offset in the document), `length` and `ids`.
    Only documents longer than `capacity` are split, into full pieces plus a remainder. `ids` is a
    binary column of little-endian uint32 values. Null or empty text yields only the end token id.
    Rows with a null `doc_id` are dropped, and the rest are deduplicated by `doc_id`
    (`corpus.deduplicate_by_doc_id`). Other columns are ignored; empty input gives an empty result.
    """

    def split_batch(batch: pa.RecordBatch) -> ColumnBatch:
        ids = encoder(batch["text"])
        piece_counts = -(-np.diff(ids.offsets) // capacity)
        piece_idx = concat_ranges(0, piece_counts)
        offsets = np.append(
            np.repeat(ids.offsets[:-1], piece_counts) + piece_idx * capacity,
            ids.offsets[-1],
        )
        return {
            "doc_id": np.repeat(batch["doc_id"].to_numpy(), piece_counts),
            "piece": piece_idx,
            "start": piece_idx * capacity,
            "length": np.diff(offsets),
            "ids": to_binary_array(ids.values, offsets),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_text_batches(corpus.documents(docs), split_batch, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    pieces_per_partition: int = 20_000,
    max_reshuffles: int = 3,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, filling sequences contiguously from 0.

    A partition that meets its lower bound finalizes all but its least-filled sequence. Otherwise it
    finalizes only full sequences. The remaining pieces are repartitioned by sequence and repacked
    if that reduces the sequence count. This repeats until they fit in one partition, at most
    `max_reshuffles` times. Each piece also gets its partition's optimality certificate:
    `partition_id`, `partition_sequences` and `partition_bound`, a lower bound on the sequence count
    of any packing of those pieces.

    Ties in length are broken by `doc_id` and `piece`, so the result is deterministic. All input
    columns are preserved, except that the output columns above are overwritten. The job fails if a
    `length` is null or outside the range 1 to `capacity`.
    """
    rows = pieces.drop(*_PLACEMENT_COLUMNS).selectExpr(
        "struct(*) row", "monotonically_increasing_id() key"
    )
    with Workspace() as work:
        # Pack and reshuffle lengths only. Token ids are shuffled once, in the final join.
        rows, placements, partition_offset = work.keep(rows), [], 0
        pending = rows.selectExpr(
            "key", "row.doc_id", "row.piece", "bigint(row.length) AS length"
        )
        for iteration in range(max_reshuffles + 1):
            num_partitions = max(ceil(pending.count() / pieces_per_partition), 1)
            is_last = num_partitions == 1 or iteration == max_reshuffles
            partition_key = (
                xxhash64("sequence_id") if iteration else xxhash64("doc_id", "piece")
            )
            partitioned = pending.withColumn(
                "partition_id",
                partition_offset + pmod(partition_key, lit(num_partitions)),
            )
            pack_fn = partial(_pack_partition, capacity, is_last)
            packed = work.keep(
                map_groups(partitioned, col("partition_id"), pack_fn, _PACKED_SCHEMA)
            )
            placements.append(
                packed.filter("settled").select("key", *_PLACEMENT_COLUMNS)
            )
            if is_last:
                break
            pending, partition_offset = (
                packed.filter("NOT settled"),
                partition_offset + num_partitions,
            )
    return rows.join(union_all(placements), "key").select("row.*", *_PLACEMENT_COLUMNS)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's unpadded `ids`, with the `doc_ids` and `offsets` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _pack_partition(
    capacity: int, last: bool, pieces: pa.Table
) -> Iterator[ColumnBatch]:
    pieces = pieces.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
    lengths = pieces["length"].to_numpy()
    if not np.all((lengths >= 1) & (lengths <= capacity)):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")

    bins = best_fit_decreasing(lengths, capacity)
    if "sequence_id" in pieces.column_names:
        previous_bins = np.unique(pieces["sequence_id"], return_inverse=True)[1]
        bins = min(bins, previous_bins, key=np.max)
    bin_loads = np.bincount(bins, lengths).astype(np.int64)
    lower_bound = bin_count_lower_bound(np.bincount(lengths, minlength=capacity + 1))
    meets_bound = len(bin_loads) == lower_bound
    is_finalized = (
        (bin_loads == capacity)
        | last
        | (meets_bound & (np.arange(len(bin_loads)) != bin_loads.argmin()))
    )
    if meets_bound or not last:
        # Full sequences are optimal, as is any subset of the sequences in an optimal packing.
        lower_bound = is_finalized.sum()

    order = np.argsort(bins, kind="stable")
    offsets = np.empty_like(bins)
    offsets[order] = offsets_of(lengths[order])[:-1]
    partition_ids = pieces["partition_id"].to_numpy()
    yield {
        **{name: pieces[name].chunk(0) for name in _PIECE_COLUMNS},
        "sequence_id": partition_ids << 32 | bins,
        "offset": offsets - offsets_of(bin_loads)[bins],
        "partition_id": partition_ids,
        "partition_sequences": np.full(len(bins), is_finalized.sum()),
        "partition_bound": np.full(len(bins), lower_bound),
        "settled": is_finalized[bins],
    }
