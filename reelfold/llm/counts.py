"""Count hashed features across a corpus using fixed-size tables."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelfold.llm.batches import ColumnBatch, map_batches, split_text_batches

FeatureCounts = tuple[str, np.ndarray, np.ndarray | int]

_SLOTS_PER_SEGMENT = 4096
_SEGMENT_SCHEMA = "name string, segment int, counts binary"


def hash_to_slot(hashes: np.ndarray, num_slots: int) -> np.ndarray:
    return (hashes & (num_slots - 1)).view(np.int64)


def count_features(
    df: DataFrame,
    featurize: Callable[[pa.RecordBatch], Iterable[FeatureCounts]],
    num_slots: int,
) -> dict[str, np.ndarray]:
    """Aggregate the (table name, hashes, occurrence counts) tuples from `featurize` over all rows.

    Each task builds partial count tables, which are then summed by segment in parallel. Neither
    the shuffle size per task nor the result (8 bytes per slot per table) grows with the corpus.
    """
    if num_slots < _SLOTS_PER_SEGMENT or num_slots.bit_count() != 1:
        raise ValueError(
            f"slots must be a power of two, and at least {_SLOTS_PER_SEGMENT}"
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        tables = defaultdict(lambda: np.zeros(num_slots, np.int64))
        for batch in split_text_batches(batches):
            for name, hashes, occurrences in featurize(batch):
                np.add.at(tables[name], hash_to_slot(hashes, num_slots), occurrences)
        for name, table in tables.items():
            segments = enumerate(table.reshape(-1, _SLOTS_PER_SEGMENT))
            yield _compress_segments(
                {(name, index): counts for index, counts in segments if counts.any()}
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        totals = defaultdict(int)
        for name, index, counts in _decompress_segments(batches):
            totals[name, index] += counts
        yield _compress_segments(totals)

    partial_df = map_batches(df, count_partition, _SEGMENT_SCHEMA).repartition(
        "name", "segment"
    )
    merged_counts = map_batches(partial_df, merge_counts, _SEGMENT_SCHEMA).toArrow()
    result = defaultdict(lambda: np.zeros(num_slots, np.int64))
    for name, index, counts in _decompress_segments(merged_counts.to_batches()):
        result[name].reshape(-1, _SLOTS_PER_SEGMENT)[index] = counts
    return result


def _compress_segments(segments: dict[tuple[str, int], np.ndarray]) -> ColumnBatch:
    return {
        "name": [name for name, _ in segments],
        "segment": [index for _, index in segments],
        "counts": [
            pa.compress(counts, "zstd", asbytes=True) for counts in segments.values()
        ],
    }


def _decompress_segments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, int, np.ndarray]]:
    for batch in batches:
        for row in batch.to_pylist():
            counts = pa.decompress(row["counts"], 8 * _SLOTS_PER_SEGMENT, "zstd")
            yield row["name"], row["segment"], np.frombuffer(counts, np.int64)
