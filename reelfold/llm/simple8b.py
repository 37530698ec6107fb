"""Simple-8b encoding of unsigned 32-bit ids in independent blocks, with escapes for outliers.

Based on Anh and Moffat, "Index compression using 64-bit words" (2010). The top 4 bits of a word
select how many equal-width slots the other 60 hold. A slot value of 1 is an escape marker: its id
is the next one in a separate list of uncompressed ids. To reserve that value, nonzero ids are
stored as `id + 1`. Escaping a block's few widest ids stops them from widening neighbouring slots.
"""

from typing import NamedTuple

import numpy as np

from reelfold.llm.arrays import offsets_of

BLOCK_IDS = 1024

# Slots per word and bits per slot, indexed by selector.
_SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
_BITS_BY_SELECTOR = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_ESCAPE = 1
_ESCAPES_PER_BLOCK = BLOCK_IDS // 64


class EncodedBlocks(NamedTuple):
    """Encoded words and escapes with per-block offsets. Block `b` starts at index `b * BLOCK_IDS`."""

    words: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray


def encode(ids: np.ndarray) -> EncodedBlocks:
    """Encode unsigned 32-bit ids, padding the last block with zeros."""
    blocks = np.pad(ids, (0, -len(ids) % BLOCK_IDS)).reshape(-1, BLOCK_IDS)
    values = blocks.astype(np.uint64) + (blocks >= _ESCAPE)
    widths = np.frexp(values.view(np.int64))[1].astype(np.int16)
    cutoff_widths = np.sort(widths)[:, -1 - _ESCAPES_PER_BLOCK].clip(
        _ESCAPE.bit_length()
    )
    is_escaped = widths > _BITS_BY_SELECTOR[
        np.searchsorted(_BITS_BY_SELECTOR, cutoff_widths)
    ][:, None].astype(np.int16)
    values[is_escaped], widths[is_escaped] = _ESCAPE, _ESCAPE.bit_length()

    selectors = _choose_densest_selectors(widths.astype(np.uint8))
    is_word_start = _find_word_starts(selectors)
    starts = np.flatnonzero(is_word_start)
    selectors = selectors.ravel()[starts]
    values = values.ravel()
    words = selectors.astype(np.uint64) << 60
    for word_indices, slots, bits in _group_by_selector(selectors):
        value_starts = starts[word_indices]
        packed = words[word_indices]
        for slot in range(slots):
            packed |= values[slot:][value_starts] << slot * bits
        words[word_indices] = packed
    counts = (np.count_nonzero(mask, axis=1) for mask in (is_word_start, is_escaped))
    return EncodedBlocks(words, blocks[is_escaped], *map(offsets_of, counts))


def decode(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Decode the ids from any contiguous range of complete blocks."""
    selectors = (words >> 60).astype(np.uint8)
    starts = offsets_of(_SLOTS[selectors])
    values = np.empty(starts[-1], np.uint64)
    for word_indices, slots, bits in _group_by_selector(selectors):
        value_starts = starts[word_indices]
        packed = words[word_indices]
        for slot in range(slots):
            values[slot:][value_starts] = (packed >> slot * bits) & ((1 << bits) - 1)
    ids = (values - (values > _ESCAPE)).astype("<u4")
    ids[values == _ESCAPE] = escapes
    return ids


def _choose_densest_selectors(widths: np.ndarray) -> np.ndarray:
    """For each start position, return the selector that packs the most ids within the block."""
    selectors = np.full(widths.shape, len(_SLOTS) - 1, np.uint8)
    max_widths, window_size = widths, 1
    for slots, bits in zip(_SLOTS[-2::-1].tolist(), _BITS_BY_SELECTOR[-2::-1].tolist()):
        extra_slots = slots - window_size
        max_widths = np.maximum(
            max_widths[:, :-extra_slots], max_widths[:, extra_slots:]
        )
        window_size = slots
        fits = max_widths <= bits
        if not fits.any():
            break
        selectors[:, : fits.shape[1]] -= fits
    return selectors


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return a mask of word start positions, advancing all blocks by one word per iteration."""
    flat_selectors = selectors.ravel()
    is_word_start = np.zeros(selectors.size, bool)
    positions = np.arange(0, selectors.size, BLOCK_IDS)
    while len(positions):
        is_word_start[positions] = True
        positions = positions + _SLOTS[flat_selectors[positions]]
        positions = positions[positions & (BLOCK_IDS - 1) != 0]
    return is_word_start.reshape(selectors.shape)


def _group_by_selector(selectors: np.ndarray):
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        yield np.flatnonzero(selectors == selector), int(_SLOTS[selector]), int(
            _BITS_BY_SELECTOR[selector]
        )
