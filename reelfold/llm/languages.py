"""Span-level language identification.

A word's script narrows the candidates to the languages written in that script. Candidates are
scored by naive Bayes over the word's character n-grams, and Viterbi decoding with a language switch
penalty turns the scores into spans.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from reelfold.functions import ColumnOrName
from reelfold.llm.arrays import (
    mark_run_starts,
    mix64,
    offsets_of,
    offsets_to_row_indices,
    concat_ranges,
    reduce_rows,
)
from reelfold.llm.batches import ColumnBatch, to_list_array, make_text_udf
from reelfold.llm.corpus import clean_text
from reelfold.llm.counts import FeatureCounts, count_features, hash_to_slot
from reelfold.llm.letters import (
    SCRIPTS,
    LetterWords,
    distinct,
    extract_letter_words,
    build_script_table,
)
from reelfold.llm.viterbi import viterbi_decode

UNDETERMINED = "und"

# The model uses 1 MB per language. The first slots count words by script; the rest count n-grams.
MAX_LANGUAGES = 256
_SLOTS = 1 << 18

_MAX_NGRAM_LENGTH = 4
_MIN_SCRIPT_SHARE = 0.01
_SMOOTHING = 0.01

# Maximum log-likelihood penalty that one word can give a language that uses the word's script.
_MAX_EVIDENCE = 6.0

_MAX_SCORE_MATRIX_CELLS = 9 * 1024 * 1024
_RESULT_SCHEMA = "lang string, score double, spans array<struct<start: int, stop: int, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    priors: np.ndarray
    gram_scores: np.ndarray
    writes_script: np.ndarray
    scripts: np.ndarray

    @classmethod
    def fit(cls, train_df: DataFrame) -> "LanguageModel":
        """Fit a model on the full `text` and the `lang` label of every row.

        Rows with no letters, or whose `lang` is null or `und`, are skipped. Duplicate rows count
        each time, and other columns are ignored. Empty input gives a model with no languages.
        """
        train_df = train_df.select(
            col("lang").cast("string"), clean_text("text").alias("text")
        )
        train_df = train_df.filter(col("lang") != UNDETERMINED)
        script_table = build_script_table()
        if train_df.select("lang").distinct().count() > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

        def extract_features(batch: pa.RecordBatch) -> Iterator[FeatureCounts]:
            for language in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                words = extract_letter_words(texts, script_table)
                unique_indices, codes = distinct(words.hashes)
                occurrences = np.bincount(codes)
                yield language, words.scripts[unique_indices].astype(
                    np.uint64
                ), occurrences
                for slots, offsets in _iter_ngram_slots(words, unique_indices):
                    yield language, slots, occurrences.repeat(np.diff(offsets))

        counts_by_lang = count_features(train_df, extract_features, _SLOTS)
        languages = sorted(
            counts_by_lang,
            key=lambda language: (-counts_by_lang[language].sum(), language),
        )
        counts = (
            np.array([counts_by_lang[name] for name in languages], np.float32)
            .reshape(-1, _SLOTS)
            .T
        )
        script_counts = counts[: len(SCRIPTS)]
        freqs = counts / counts.sum(axis=0)
        word_counts = script_counts.sum(axis=0)
        total_freqs = freqs.sum(axis=1, keepdims=True)
        likelihoods = freqs + _SMOOTHING * total_freqs / max(len(languages), 1) + 1e-12
        return cls(
            tuple(languages),
            np.log(word_counts / word_counts.sum()),
            np.ascontiguousarray(np.log(likelihoods) / _MAX_NGRAM_LENGTH),
            script_counts >= _MIN_SCRIPT_SHARE * word_counts,
            script_table,
        )

    def identify(self, text: ColumnOrName, switch_penalty: float = 10.0) -> Column:
        """Return a struct of `lang`, `score` and `spans` for the full text, without truncation.

        Each span has `start` and `stop` (0-based character offsets, `stop` exclusive) and `lang`,
        which is `und` if no known language uses its script. The top-level `lang` is the known
        language with the most letters, weighted by span confidence; `score` is that weighted count
        as a fraction of all letters. Ties go to the language with the most training data. Returns
        `und` with a score of 0 if the text is null or has no letters, or the model has no languages.
        """

        def identify_batch(texts: pa.Array) -> ColumnBatch:
            return self._describe(texts, switch_penalty)

        batch_limit = _MAX_SCORE_MATRIX_CELLS // max(len(self.languages) + 1, 8)
        return make_text_udf(identify_batch, _RESULT_SCHEMA, batch_limit)(text)

    def keep_identified(self, docs: DataFrame, min_score: float = 0.3) -> DataFrame:
        """Filter to rows whose `text` is in a known language with a score of at least `min_score`.

        A model with no languages can't score texts, so it only drops those without letters.
        """
        if not self.languages:
            return docs.filter(col("text").rlike(r"\p{L}"))
        prediction = self.identify("text")
        return docs.filter(
            (prediction.lang != UNDETERMINED) & (prediction.score >= min_score)
        )

    def _word_scores(self, words: LetterWords, excluded_score: float) -> np.ndarray:
        """Return a word-by-language score matrix with a last column for `und`. Row maxima are 0."""
        unique_indices, codes = distinct(words.hashes)
        scores = sum(
            reduce_rows(np.add, self.gram_scores.take(slots, axis=0), offsets)
            for slots, offsets in _iter_ngram_slots(words, unique_indices)
        )
        is_candidate = self.writes_script[words.scripts[unique_indices]]
        max_scores = scores.max(
            axis=1, keepdims=True, where=is_candidate, initial=-np.inf
        )
        scores = np.where(
            is_candidate,
            np.maximum(scores - max_scores, -_MAX_EVIDENCE),
            excluded_score,
        )
        und_scores = np.where(is_candidate.any(axis=1), excluded_score, 0)
        return (
            np.column_stack((scores, und_scores)).astype(np.float32).take(codes, axis=0)
        )

    def _describe(self, texts: pa.Array, switch_penalty: float) -> ColumnBatch:
        words = extract_letter_words(texts, self.scripts)
        # Switching language and back must cost less than a label that mismatches the word's script.
        scores = self._word_scores(words, -(2 * switch_penalty + 10 * _MAX_EVIDENCE))
        has_letters = np.diff(words.offsets) > 0
        scores[words.offsets[:-1][has_letters], :-1] += self.priors
        labels = viterbi_decode(scores, words.offsets, switch_penalty)
        rows = offsets_to_row_indices(words.offsets)

        span_offsets = np.append(
            np.flatnonzero(mark_run_starts(rows, labels)), len(labels)
        )
        labels = labels[span_offsets[:-1]]
        rows = rows[span_offsets[:-1]]
        span_scores = reduce_rows(np.add, scores, span_offsets).astype(np.float64)
        odds = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
        confidence = odds[np.arange(len(labels)), labels] / odds.sum(axis=1)
        letter_counts = reduce_rows(np.add, words.ends - words.starts, span_offsets)
        lang_scores = np.zeros((len(texts), scores.shape[1]))
        np.add.at(
            lang_scores,
            (rows, labels),
            confidence * letter_counts / np.bincount(rows, letter_counts)[rows],
        )
        lang_scores[:, -1] = 0

        lang_names = pa.array([*self.languages, UNDETERMINED])
        spans = {
            "start": words.starts[span_offsets[:-1]] - words.bounds[rows],
            "stop": words.ends[span_offsets[1:] - 1] - words.bounds[rows],
            "lang": lang_names.take(labels),
        }
        return {
            "lang": lang_names.take(
                np.where(has_letters, lang_scores.argmax(axis=1), len(self.languages))
            ),
            "score": lang_scores.max(axis=1).clip(0, 1),
            "spans": to_list_array(
                spans, np.searchsorted(rows, np.arange(len(texts) + 1))
            ),
        }


def _iter_ngram_slots(
    words: LetterWords, indices: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hash slots and per-word offsets of the words at `indices`.

    Each word is padded with a zero at both ends to mark its boundaries.
    """
    lengths = (words.ends - words.starts)[indices]
    padded_offsets = offsets_of(lengths + 2)
    code_points = np.zeros(padded_offsets[-1], np.uint64)
    code_points[concat_ranges(padded_offsets[:-1] + 1, lengths)] = words.points[
        concat_ranges(words.starts[indices], lengths)
    ]
    hashes = np.ones(len(code_points) + 1, np.uint64) << 32
    for n in range(1, _MAX_NGRAM_LENGTH + 1):
        hashes = mix64(hashes[:-1] + code_points[n - 1 :])
        counts = np.maximum(lengths + 3 - n, 0)
        slots = hash_to_slot(hashes[concat_ranges(padded_offsets[:-1], counts)], _SLOTS)
        yield np.maximum(slots, len(SCRIPTS)), offsets_of(counts)
