"""Vectorized word tokenization and hashing for batches of texts."""

from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelfold.llm.arrays import mix64
from reelfold.llm.batches import flatten_bytes

# Words are delimited by ASCII whitespace only.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 40


class Words(NamedTuple):
    """A tokenized batch of texts, where word `i` is `data[starts[i]:ends[i]]`.

    `offsets` and `bounds` hold the text boundaries as word indices and byte offsets, respectively.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        uint64_windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * _HASH_BASE
        pending = slice(None)
        for offset in range(0, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                uint64_windows[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = (
                pending[remaining > 8] if offset else np.flatnonzero(remaining > 8)
            )
        for index in pending:
            digest = blake2b(
                self.data[self.starts[index] : self.ends[index]], digest_size=8
            )
            hashes[index] = int.from_bytes(digest.digest())
        return hashes


def split_words(texts: pa.Array) -> Words:
    """Tokenize each text into the words that match `WORD_PATTERN`."""
    data, bounds = flatten_bytes(texts)
    is_space = np.ones(len(data) + 2, bool)
    is_space[1:-1] = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary = is_space[:-1] != is_space[1:]
    is_boundary[bounds] = True
    starts = np.flatnonzero(is_boundary & ~is_space[1:])
    ends = np.flatnonzero(is_boundary & ~is_space[:-1])
    return Words(data, starts, ends, np.searchsorted(starts, bounds), bounds)


def hash_phrases(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Hash word n-grams with a polynomial rolling hash, in time independent of n-gram length."""
    powers, inverse_powers = (
        np.cumprod(np.full(len(hashes), base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    prefix_sums = np.cumulative_sum(hashes * powers, include_initial=True)
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )
