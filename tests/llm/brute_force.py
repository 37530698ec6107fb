"""Brute-force reference implementations of the corpus operators, for small inputs."""

import re
from fractions import Fraction
from hashlib import sha256
from itertools import combinations

from tokenizers import Tokenizer

from reelfold.llm.encoding import resolve_tokenizer_path

Texts = dict[int, str | None]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def is_similar(left: set, right: set, threshold: float) -> bool:
    num_shared = len(left & right)
    return num_shared > 0 and Fraction(num_shared, len(left | right)) >= Fraction(
        str(threshold)
    )


def remove_repeated_passages(texts: Texts, width: int) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        tokens = words(texts[doc_id])
        windows = [tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]
        duplicate_positions = {
            i + n
            for i, window in enumerate(windows)
            if window in seen
            for n in range(width)
        }
        deduplicated[doc_id] = [
            word for i, word in enumerate(tokens) if i not in duplicate_positions
        ]
        seen.update(windows)
    return deduplicated


def shingles(text: str | None, width: int) -> set:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def links(texts: Texts, width: int, threshold: float) -> set[tuple[int, int]]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    pairs = combinations(sorted(shingle_sets, reverse=True), 2)
    return {
        (high, low)
        for high, low in pairs
        if is_similar(shingle_sets[high], shingle_sets[low], threshold)
    }


def components(texts: Texts, width: int, threshold: float) -> dict[int, int]:
    groups = {doc_id: {doc_id} for doc_id in texts}
    for high, low in links(texts, width, threshold):
        groups |= dict.fromkeys(merged := groups[high] | groups[low], merged)
    return {doc_id: min(group) for doc_id, group in groups.items()}


def build_line_word_sets(texts: Texts) -> dict[tuple[int, int], set]:
    return {
        (doc_id, line_number): set(words(line.lower()))
        for doc_id in sorted(texts)
        for line_number, line in enumerate((texts[doc_id] or "").split("\n"))
    }


def find_near_duplicate_lines(texts: Texts, threshold: float) -> list[tuple[int, int]]:
    word_sets = build_line_word_sets(texts)
    pairs = combinations(word_sets, 2)
    return sorted(
        {
            later
            for earlier, later in pairs
            if is_similar(word_sets[earlier], word_sets[later], threshold)
        }
    )


def overlap(
    text: str | None, item: str | None, min_words: int, substitutions: int
) -> bool:
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (s or "").lower()) for s in (text, item)
    )
    allowed_substitutions = min(
        substitutions, len(item_words) * substitutions // min_words
    )
    min_matches = min(min_words, len(item_words) - allowed_substitutions)
    for shift in (
        range(-len(item_words), len(doc_words)) if len(item_words) >= 6 else ()
    ):
        positions = range(max(-shift, 0), min(len(item_words), len(doc_words) - shift))
        matches = [i for i in positions if doc_words[i + shift] == item_words[i]]
        if any(
            b - a < min_matches + substitutions
            for a, b in zip(matches, matches[min_matches - 1 :])
        ):
            return True
    return False


def encode_texts(texts: Texts, vocabulary: str) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
    tokenizer.encode_special_tokens = True
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }
