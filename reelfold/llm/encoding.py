"""Batch tokenization with a word-level cache that bypasses the tokenizer for most words."""

import os
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from reelfold.llm.arrays import mix64, offsets_of
from reelfold.llm.batches import to_binary_array, flatten_bytes, to_list_array

TOKEN_ID_DTYPE = np.dtype("<u4")

# Texts are always split at the space in this separator, so no word can contain it.
_WORD_SEPARATOR = "< >"
_WORDS_PER_CALL = 64

# Cache slot count, and per-slot limits on word length and token ids: 30 MB for 16-bit ids.
_SLOTS = 750_000
_BYTES_PER_SLOT = 24
_IDS_PER_SLOT = 8

# Used to detect tokenizers whose output changes when texts are split at word boundaries.
_PROBE_TEXT = "New York isn't of the  same\n\n size , e.g. 1 000 km\u00b2,\nor.\n\nIt is, a.b  \u4e2d "


class TokenIds(NamedTuple):
    """Token ids for a batch of texts, as flat values and per-text offsets."""

    values: np.ndarray
    offsets: np.ndarray


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class Encoder:
    """Encodes texts with a `tokenizers` file, without special tokens, and appends `end_id` to each.

    Special token strings are encoded as plain text to prevent special token injection. The file is
    read on the driver and broadcast, so executors need no local copy. Each Python worker keeps its
    own bounded cache. Tokenizers that merge across words fall back to full-text encoding.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int = 0) -> None:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._end_id = end_id
        self._shared = spark.sparkContext.broadcast({"definition": tokenizer.to_str()})

    def __call__(self, texts: pa.Array) -> TokenIds:
        worker_state = self._shared.value
        if "encode" not in worker_state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            full_encoder = _FullTextEncoder(worker_state["definition"])
            probe = pa.array([_PROBE_TEXT])
            expected = full_encoder(probe).values
            word_cache = _WordCache(full_encoder)
            is_cacheable = np.array_equal(word_cache(probe).values, expected)
            worker_state["encode"] = (
                word_cache
                if is_cacheable
                else _FullTextEncoder(worker_state["definition"])
            )
        values, offsets = worker_state["encode"](texts)
        return TokenIds(
            np.insert(values, offsets[1:], self._end_id),
            offsets + np.arange(len(offsets)),
        )


class _FullTextEncoder:
    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True

    def __call__(self, texts: pa.Array) -> TokenIds:
        encodings = self.tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        return TokenIds(
            np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE),
            offsets_of(list(map(len, ids))),
        )


class _WordCache:
    """Direct-mapped token id cache: each word hashes to one slot and evicts any existing entry."""

    def __init__(self, encoder: _FullTextEncoder) -> None:
        encoder.tokenizer.add_tokens([AddedToken(_WORD_SEPARATOR, normalized=False)])
        self._encode = encoder
        self._mark = encoder.tokenizer.token_to_id(_WORD_SEPARATOR)
        id_dtype = np.min_scalar_type(max(encoder.tokenizer.get_vocab().values()))
        slot_dtype = [
            ("word", np.uint64, _BYTES_PER_SLOT // 8),
            ("ids", id_dtype, _IDS_PER_SLOT),
        ]
        self._slots = np.zeros(_SLOTS, slot_dtype)

    def __call__(self, texts: pa.Array) -> TokenIds:
        data, offsets = flatten_bytes(texts)
        word_starts = _find_word_starts(data, offsets)
        words = to_binary_array(data, word_starts).dictionary_encode()
        values, ends = flatten_bytes(self._ids_of(words.dictionary).take(words.indices))
        return TokenIds(
            values.view(TOKEN_ID_DTYPE),
            ends[np.searchsorted(word_starts, offsets)] // TOKEN_ID_DTYPE.itemsize,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        # 0xFF never occurs in UTF-8, so padding with it keeps words of different lengths distinct.
        keys, word_fits = _pad_or_truncate(*flatten_bytes(words), _BYTES_PER_SLOT, 0xFF)
        keys = keys.view(np.uint64)
        slot_indices = reduce(lambda acc, x: mix64(acc ^ x), keys.T, 0) % _SLOTS
        slots = self._slots.take(slot_indices.view(np.int64))
        is_hit = word_fits & (slots["word"] == keys).all(axis=1)
        rows = slots["ids"][is_hit]
        cached_ids = TokenIds(
            rows[rows != self._mark].astype(TOKEN_ID_DTYPE),
            offsets_of((rows != self._mark).sum(1)),
        )

        new_ids = self._tokenize(words.filter(~is_hit))
        rows, ids_fit = _pad_or_truncate(*new_ids, _IDS_PER_SLOT + 1, self._mark)
        slots["word"], slots["ids"][~is_hit] = keys, rows[:, :-1]
        cacheable_indices = np.flatnonzero(~is_hit)[ids_fit & word_fits[~is_hit]]
        self._slots[slot_indices[cacheable_indices]] = slots[cacheable_indices]
        order = (
            np.where(is_hit, np.cumsum(is_hit), is_hit.sum() + np.cumsum(~is_hit)) - 1
        )
        return pa.concat_arrays(
            [to_binary_array(*cached_ids), to_binary_array(*new_ids)]
        ).take(order)

    def _tokenize(self, words: pa.Array) -> TokenIds:
        """Tokenize words in separator-joined chunks; one call per word would cost twice as much."""
        chunks = to_list_array(
            words, np.append(np.arange(0, len(words), _WORDS_PER_CALL), len(words))
        )
        separator = _WORD_SEPARATOR.encode()
        joined = [
            separator.join(chunk) + separator
            for chunk in chunks.to_numpy(zero_copy_only=False)
        ]
        values = self._encode(pa.array(joined, pa.large_string())).values
        separator_indices = np.flatnonzero(values == self._mark)
        return TokenIds(
            np.delete(values, separator_indices),
            offsets_of(np.diff(separator_indices, prepend=-1) - 1),
        )


def _pad_or_truncate(
    values: np.ndarray, offsets: np.ndarray, width: int, pad_value: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows padded or truncated to `width`, and a mask of the rows that were padded."""
    lengths = np.diff(offsets)
    rows = sliding_window_view(np.pad(values, (0, width)), width)[offsets[:-1]]
    rows[np.arange(width) >= lengths[:, None]] = pad_value
    return rows, lengths < width


def _find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return word start offsets: text starts, spaces, newlines, and commas or periods after letters.

    Whitespace runs are kept intact because tokenizers have their own rules for them.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    # In UTF-8, non-ASCII whitespace starts with C2, E1, E2 or E3.
    is_visible_start = is_visible | ((data > 0xC2) & (data < 0xE1)) | (data > 0xE3)
    is_space = data == ord(" ")
    is_punct = (data == ord(",")) | (data == ord("."))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_visible[:-1] & (is_space | (data == ord("\n")))[1:]) | (
        is_letter[:-1] & is_punct[1:]
    )
    is_boundary[:-2] |= is_space[:-1] & is_visible_start[1:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
