"""Hashed token sets sorted in a global token order, for exact Jaccard similarity joins.

Under any global order, two sets with enough overlap must share a token in their prefixes. Sorting
rare tokens first only reduces the number of candidates, so approximate counts don't affect recall.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_intersect, ceil

from reelfold.llm.arrays import (
    mark_run_starts,
    mix64,
    offsets_of,
    offsets_to_row_indices,
    concat_ranges,
    reduce_rows,
)
from reelfold.llm.batches import to_binary_array, to_list_array
from reelfold.llm.counts import count_features, hash_to_slot
from reelfold.operators.joins import lookup_join

COUNT_SLOTS = 1 << 22


class Tokens(NamedTuple):
    """The 64-bit token hashes for a batch of texts."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rarest_first(self, counts: np.ndarray) -> "Tokens":
        """Return each text's distinct tokens, sorted by `count_tokens` frequency and then by hash."""
        dict_encoded = pa.array(self.hashes).dictionary_encode()
        tokens = dict_encoded.dictionary.to_numpy()
        order = np.argsort(tokens)
        order = order[
            np.argsort(counts[hash_to_slot(tokens[order], len(counts))], kind="stable")
        ]
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        keys = np.sort(
            offsets_to_row_indices(self.offsets) << 32
            | ranks[dict_encoded.indices.to_numpy()]
        )
        keys = keys[mark_run_starts(keys)]
        offsets = np.searchsorted(keys, np.arange(len(self.offsets)) << 32)
        return Tokens(tokens[order][keys & 0xFFFFFFFF], offsets)

    def first(self, lengths: np.ndarray) -> "Tokens":
        lengths = np.minimum(lengths, self.sizes)
        return Tokens(
            self.hashes[concat_ranges(self.offsets[:-1], lengths)], offsets_of(lengths)
        )

    def fingerprints(self) -> pa.Array:
        """Return a 128-bit fingerprint of each text's token set. Tokens must be distinct."""
        hash_sums = [
            reduce_rows(np.add, h, self.offsets)
            for h in (self.hashes, mix64(self.hashes))
        ]
        return to_binary_array(
            np.column_stack(hash_sums).ravel(), 2 * np.arange(len(self.offsets))
        )

    def parities(self, num_words: int) -> np.ndarray:
        """Return a parity bitmap of `num_words` 64-bit integers per text. Each token flips one bit.

        For sets of distinct tokens, the Hamming distance between two bitmaps is a lower bound on
        the size of the symmetric difference.
        """
        bit_indices = (self.hashes >> 32) % (64 * num_words)
        bitmaps = np.zeros(num_words * len(self.sizes), np.uint64)
        word_indices = num_words * offsets_to_row_indices(self.offsets) + (
            bit_indices >> 6
        ).view(np.int64)
        np.bitwise_xor.at(bitmaps, word_indices, 1 << (bit_indices & 63))
        return bitmaps.view(np.int64).reshape(-1, num_words)

    def as_lists(self) -> pa.Array:
        return to_list_array(self.hashes.view(np.int64), self.offsets)


@dataclass(frozen=True)
class Jaccard:
    """The threshold `intersection / union >= top / bottom` and the integer bounds it implies."""

    top: int
    bottom: int

    @classmethod
    def at_least(cls, similarity: float) -> "Jaccard":
        if not 0 < similarity <= 1:
            raise ValueError("similarity must be above 0 and at most 1")
        return cls(*Fraction(similarity).limit_denominator(10_000).as_integer_ratio())

    def smallest_partner(self, size):
        """Return the minimum size of a matching set (length filter), also the minimum overlap."""
        return _ceil_div(size * self.top, self.bottom)

    def prefix_length(self, size):
        """Return the length of the prefix in which matching sets share a token (prefix filter)."""
        return size - self.smallest_partner(size) + 1

    def largest_partner(self, size, position):
        """Return the maximum size of a matching set (positional filter).

        `position` is the index of the first shared token in the set of the given `size`.
        """
        return -_ceil_div((position - size) * (self.top + self.bottom), self.top) - size

    def overlap(self, size, other_size):
        """Return the minimum overlap required for sets of these sizes to match."""
        return _ceil_div((size + other_size) * self.top, self.top + self.bottom)

    def allows_difference(
        self, difference_size: np.ndarray, total_size: np.ndarray
    ) -> np.ndarray:
        """Return whether two sets can match, given the size of their symmetric difference."""
        return difference_size * np.int64(self.bottom + self.top) <= total_size * (
            self.bottom - self.top
        )

    def verified(
        self, pairs: DataFrame, token_sets: DataFrame, key_cols: list[str]
    ) -> DataFrame:
        """Return the `pairs` that meet the threshold, looking up their `tokens` in `token_sets`.

        A pair identifies one set by `key_cols` and the other by those names prefixed with `other_`.
        """
        other_key_cols = [f"other_{name}" for name in key_cols]
        left_sets = token_sets.select(
            *key_cols, array_distinct("tokens").alias("tokens")
        )
        right_sets = left_sets.toDF(*other_key_cols, "other_tokens")
        joined = lookup_join(
            lookup_join(pairs, left_sets, key_cols, "inner"),
            right_sets,
            other_key_cols,
            "inner",
        )
        min_overlap = self.overlap(
            F.size("tokens").cast("long"), F.size("other_tokens")
        )
        matches = joined.filter(
            F.size(array_intersect("tokens", "other_tokens")) >= min_overlap
        )
        return matches.select(*pairs.columns)


def count_tokens(
    docs: DataFrame, tokenize: Callable[[pa.Array], Tokens], num_slots: int
) -> Broadcast:
    """Broadcast approximate token frequencies for `docs`, counted in `num_slots` hash buckets."""
    counts = count_features(
        docs.select("text"),
        lambda batch: [("tokens", tokenize(batch["text"]).hashes, 1)],
        num_slots,
    )["tokens"]
    downcast_counts = counts.astype(np.min_scalar_type(counts.max()))
    return docs.sparkSession.sparkContext.broadcast(downcast_counts)


def _ceil_div(dividend, divisor: int):
    if isinstance(dividend, Column):
        return ceil(dividend / divisor)
    return -(-dividend // divisor)
