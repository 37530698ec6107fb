"""Word segmentation into runs of letters from a single Unicode script."""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelfold.llm.batches import flatten_bytes
from reelfold.llm.words import Words

# Unicode blocks of the major scripts. Letters outside these ranges are grouped as "other".
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

SCRIPTS = ("none", "other", *SCRIPT_RANGES)


class LetterWords(NamedTuple):
    """Lower-cased words. Word `i` consists of the code points `points[starts[i]:ends[i]]`."""

    points: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray


def build_script_table() -> np.ndarray:
    """Build a lookup table from code point to index in `SCRIPTS`; non-letters map to 0."""
    table = np.ones(sys.maxunicode + 1, np.uint8)
    for name, blocks in SCRIPT_RANGES.items():
        for first, last in blocks:
            table[first : last + 1] = SCRIPTS.index(name)
    return table * np.char.isalpha(np.arange(len(table), dtype="<u4").view("<U1"))


def extract_letter_words(texts: pa.Array, script_table: np.ndarray) -> LetterWords:
    """Split texts into words. `offsets` delimit each text's words, and `bounds` its code points."""
    data, byte_bounds = flatten_bytes(pc.utf8_lower(texts))
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    char_starts = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    bounds = np.searchsorted(char_starts, byte_bounds)
    scripts = np.pad(script_table.take(code_points), 1)
    is_boundary = scripts[:-1] != scripts[1:]
    is_boundary[bounds] = True
    starts = np.flatnonzero(is_boundary & (scripts[1:] != 0))
    ends = np.flatnonzero(is_boundary & (scripts[:-1] != 0))
    offsets = np.searchsorted(starts, bounds)
    hashes = Words(
        data, char_starts[starts], char_starts[ends], offsets, byte_bounds
    ).hashes()
    return LetterWords(
        code_points, starts, ends, scripts[starts + 1], hashes, offsets, bounds
    )


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct value, and the inverse indices."""
    encoded = pa.array(hashes).dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return unique_indices, codes
