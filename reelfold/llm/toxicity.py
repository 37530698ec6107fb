"""Toxic passage detection using maximal-scoring segments of per-word log-odds.

Words are scored by log-odds under an informative Dirichlet prior (Monroe et al., "Fightin' words",
2008). A passage is significant if non-toxic text of the same length would rarely contain one that
scores as high. This detects short passages in long texts without flagging texts for length alone.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, sqrt, xxhash64

from reelfold.functions import ColumnOrName
from reelfold.llm import corpus
from reelfold.llm.arrays import (
    mark_run_starts,
    offsets_of,
    offsets_to_row_indices,
    reduce_rows,
)
from reelfold.llm.batches import (
    ColumnBatch,
    to_list_array,
    map_batches,
    map_text_batches,
    make_text_udf,
    split_text_batches,
)
from reelfold.llm.letters import (
    LetterWords,
    distinct,
    extract_letter_words,
    build_script_table,
)
from reelfold.llm.segments import ExtremeValues, find_maximal_segments
from reelfold.storage.scratch import Workspace

_NUM_FOLDS = 5

# The prior's weight is this fraction of the training word count, distributed by overall word
# frequency, plus a pseudocount for every word.
_PRIOR_SHARE = 0.01
_PRIOR_PSEUDOCOUNT = 1.0

# Minimum log-likelihood ratio for a word to count as toxic. Words below it share one default score.
_MIN_SUPPORT = 6.0


class Segments(NamedTuple):
    """The first word index, last word index and score of each segment, with per-text offsets."""

    firsts: np.ndarray
    lasts: np.ndarray
    scores: np.ndarray
    offsets: np.ndarray


class Lexicon(NamedTuple):
    """Toxic word hashes with their log-odds, and the default log-odds for all other words."""

    words: np.ndarray
    scores: np.ndarray
    other: float

    @classmethod
    def estimate(
        cls, words: np.ndarray, counts: np.ndarray, totals: np.ndarray
    ) -> "Lexicon":
        """Estimate a lexicon from per-word (non-toxic, toxic) counts and the two class totals."""
        class_priors = (totals + 1) / (totals + 1).sum()
        word_totals = counts.sum(axis=1, keepdims=True)
        expected = np.maximum(word_totals, 1) * class_priors
        log_likelihood_ratio = (counts * np.log(np.maximum(counts, 1) / expected)).sum(
            axis=1
        )
        posterior = (
            counts + (_PRIOR_SHARE * word_totals + _PRIOR_PSEUDOCOUNT) * class_priors
        )
        word_probs = posterior / ((1 + _PRIOR_SHARE) * (totals + 1))
        scores = np.log(word_probs[:, 1] / word_probs[:, 0])
        is_toxic = (log_likelihood_ratio >= _MIN_SUPPORT) & (scores > 1)
        log_other_non_toxic, log_other_toxic = np.log1p(
            -word_probs[is_toxic].sum(axis=0).clip(0, [0.25, 0.5])
        )
        return cls(
            words[is_toxic],
            scores[is_toxic],
            float(log_other_toxic - log_other_non_toxic),
        )

    def segments(self, words: LetterWords) -> Segments:
        lexicon_indices = pc.index_in(words.hashes, pa.array(self.words))
        hit_positions = np.flatnonzero(lexicon_indices.is_valid())
        scores = self.scores[lexicon_indices.drop_null().to_numpy()]
        hit_offsets = np.searchsorted(hit_positions, words.offsets)
        all_segments = []
        counts = np.zeros(len(hit_offsets) - 1, np.int64)
        for row in np.flatnonzero(np.diff(hit_offsets)):
            row_hits = slice(hit_offsets[row], hit_offsets[row + 1])
            baseline = (hit_positions[row_hits] - words.offsets[row]) * self.other
            prefix_sums = np.cumsum(scores[row_hits] - self.other) + baseline
            segments = find_maximal_segments(
                zip((prefix_sums - scores[row_hits]).tolist(), prefix_sums.tolist())
            )
            all_segments += [
                (row_hits.start + first, row_hits.start + last, s)
                for first, last, s in segments
            ]
            counts[row] = len(segments)
        first_hits, last_hits, segment_scores = np.array(all_segments).reshape(-1, 3).T
        bounds = (
            hit_positions[first_hits.astype(np.int64)],
            hit_positions[last_hits.astype(np.int64)],
        )
        return Segments(*bounds, segment_scores, offsets_of(counts))


class Curve(NamedTuple):
    """A logistic calibration curve from features to a toxicity probability of at least `floor`.

    The floor accounts for toxic texts with no lexicon words. Without it they would flatten the
    curve, and a single lexicon word would then be enough to flag a non-toxic text.
    """

    weights: np.ndarray
    floor: float

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "Curve":
        """Fit by expectation maximisation with Newton steps, weakly regularised towards a prior."""
        prior = cls(np.array([-6.0, 2.0, 2.0]), 0.01)
        l2_penalty = 0.25 * np.eye(3)
        weights, floor = np.zeros(3), prior.floor
        for _ in range(100):
            predicted = cls(weights, 0).probability(features)
            responsibilities = (
                labels * predicted / cls(weights, floor).probability(features)
            )
            floor = ((labels - responsibilities).sum() + 10 * prior.floor) / (
                (1 - responsibilities).sum() + 10
            )
            gradient = features.T @ (responsibilities - predicted) + l2_penalty @ (
                prior.weights - weights
            )
            neg_hessian = (
                features.T * (predicted * (1 - predicted)) @ features + l2_penalty
            )
            weights = weights + np.linalg.solve(neg_hessian, gradient)
        return cls(weights, float(floor))

    def probability(self, features: np.ndarray) -> np.ndarray:
        return self.floor + (1 - self.floor) * np.exp(
            -np.logaddexp(0, -features @ self.weights)
        )


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    chance: ExtremeValues
    significance: float
    curve: Curve

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        significance: float = 0.05,
        max_documents: int = 200_000,
        max_words: int = 200_000,
    ) -> "ToxicityModel":
        """Train on the `text` of the `docs` whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

        Uses at most `max_documents` labelled documents, sampled by hash, and the `max_words` words
        most associated with toxic text. Words are counted once per document. Calibration uses
        out-of-fold scores, so each document is scored by a lexicon estimated without it.

        Null ids and labels are ignored, duplicate rows count once, and conflicting labels resolve
        to 1. Unless both classes are present, nothing is learned and all texts get the same score.
        """
        valid_labels = labels.filter(col("toxic").cast("int").isin(0, 1)).groupBy(
            "doc_id"
        )
        valid_labels = valid_labels.agg(F.max(col("toxic").cast("int")).alias("toxic"))
        with Workspace() as workspace:
            sample = workspace.store(
                valid_labels.orderBy(xxhash64("doc_id")).limit(max_documents)
            )
            examples = corpus.attach(corpus.documents(docs), sample, "inner")
            # Assign duplicate texts to the same fold to prevent leakage between folds.
            examples = examples.withColumn(
                "fold", pmod(F.hash("text"), lit(_NUM_FOLDS))
            )
            words, counts, totals = _count_words(examples, max_words, workspace)
            all_counts = counts.sum(axis=1)
            all_totals = totals.sum(axis=0)
            out_of_fold_lexicons = [
                Lexicon.estimate(
                    words, all_counts - counts[:, fold], all_totals - totals[fold]
                )
                for fold in range(_NUM_FOLDS)
            ]
            held_out = (
                _score_held_out(examples, out_of_fold_lexicons)
                .toArrow()
                .sort_by("doc_id")
            )

        targets = held_out["toxic"].to_numpy()
        num_tokens = held_out["tokens"].to_numpy()
        scores = held_out["scores"].combine_chunks()
        scores, offsets = scores.flatten().to_numpy(), offsets_of(
            scores.value_lengths()
        )
        null_model = ExtremeValues.fit(
            scores[targets[offsets_to_row_indices(offsets)] == 0],
            num_tokens[targets == 0].sum(),
        )
        features = _build_segment_features(
            null_model, significance, scores, offsets, num_tokens
        )
        lexicon = Lexicon.estimate(words, all_counts, all_totals)
        return cls(lexicon, null_model, significance, Curve.fit(features, targets))

    def assess(self, text: ColumnOrName) -> Column:
        """Return a struct of `score` (the probability that the text is toxic) and `passages`.

        `passages` lists every significant passage with `start`, `stop` (0-based character offsets,
        end-exclusive), `log_odds` and `p_value`. A null or empty text scores the same as one with
        no toxic words. Texts are never truncated, and identical texts get identical results.
        """
        scripts = build_script_table()

        def score_texts(texts: pa.Array) -> ColumnBatch:
            words = extract_letter_words(texts, scripts)
            segments = self.lexicon.segments(words)
            num_tokens = np.diff(words.offsets)
            rows = offsets_to_row_indices(segments.offsets)
            passages = {
                "start": words.starts[segments.firsts] - words.bounds[rows],
                "stop": words.ends[segments.lasts] - words.bounds[rows],
                "log_odds": segments.scores,
                "p_value": self.chance.p_value(segments.scores, num_tokens[rows]),
            }
            is_significant = passages["p_value"] <= self.significance
            passages = {
                name: values[is_significant] for name, values in passages.items()
            }
            features = _build_segment_features(
                self.chance, self.significance, *segments[2:], num_tokens
            )
            return {
                "score": self.curve.probability(features),
                "passages": to_list_array(
                    passages, offsets_of(is_significant)[segments.offsets]
                ),
            }

        passage_type = (
            "struct<start: int, stop: int, log_odds: double, p_value: double>"
        )
        return make_text_udf(
            score_texts, f"score double, passages array<{passage_type}>"
        )(text)


def _count_words(
    examples: DataFrame, max_words: int, workspace: Workspace
) -> tuple[np.ndarray, ...]:
    """Return word hashes, their document counts by fold and label, and totals over all words."""
    scripts = build_script_table()
    num_cells = 2 * _NUM_FOLDS

    def count_batch(batch: pa.RecordBatch) -> ColumnBatch:
        words = extract_letter_words(batch["text"], scripts)
        unique_indices, codes = distinct(words.hashes)
        doc_word_keys = np.sort(offsets_to_row_indices(words.offsets) << 32 | codes)
        rows, codes = np.divmod(doc_word_keys[mark_run_starts(doc_word_keys)], 1 << 32)
        cell = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()
        keys, counts = np.unique(codes * num_cells + cell[rows], return_counts=True)
        hashes = words.hashes[unique_indices[keys // num_cells]].view(np.int64)
        return {"word": hashes, "cell": keys % num_cells, "count": counts}

    partial_counts = workspace.store(
        map_text_batches(examples, count_batch, "word long, cell int, count long")
    )
    cell_sums = [
        expr(f"zeroifnull(sum(IF(cell = {n}, count, 0))) AS c{n}")
        for n in range(num_cells)
    ]
    totals = np.array(partial_counts.agg(*cell_sums).first()).reshape(_NUM_FOLDS, 2)
    non_toxic_count, toxic_count = (
        sum(col(f"c{n}") for n in range(label, num_cells, 2)) for label in (0, 1)
    )
    toxic_rate = float(totals[:, 1].sum() / max(totals.sum(), 1))
    association = (toxic_count - toxic_rate * (non_toxic_count + toxic_count)) / sqrt(
        non_toxic_count + toxic_count
    )
    word_counts = (
        partial_counts.groupBy("word")
        .agg(*cell_sums)
        .filter((toxic_count > 1) & (association > 0))
    )
    top_words = (
        word_counts.orderBy(association.desc(), "word").limit(max_words).toArrow()
    )
    words, *counts = (column.to_numpy() for column in top_words.columns)
    return (
        words.view(np.uint64),
        np.column_stack(counts).reshape(-1, _NUM_FOLDS, 2),
        totals,
    )


def _score_held_out(
    examples: DataFrame, out_of_fold_lexicons: list[Lexicon]
) -> DataFrame:
    """Return each example's token count (`tokens`) and out-of-fold segment `scores`."""
    scripts = build_script_table()

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in split_text_batches(batches):
            for fold, lexicon in enumerate(out_of_fold_lexicons):
                held_out = batch.filter(pc.equal(batch["fold"], fold))
                words = extract_letter_words(held_out["text"], scripts)
                segments = lexicon.segments(words)
                yield {
                    "doc_id": held_out["doc_id"],
                    "toxic": held_out["toxic"],
                    "tokens": np.diff(words.offsets),
                    "scores": to_list_array(segments.scores, segments.offsets),
                }

    return map_batches(
        examples,
        score_partition,
        "doc_id long, toxic int, tokens long, scores array<double>",
    )


def _build_segment_features(
    null_model: ExtremeValues,
    significance: float,
    scores: np.ndarray,
    offsets: np.ndarray,
    num_tokens: np.ndarray,
) -> np.ndarray:
    """Return per-text features: intercept, log1p of max surprisal, log1p of total surprisal.

    The total includes only significant segments.
    """
    surprisal = np.logaddexp(
        0, null_model.surprise(scores, num_tokens[offsets_to_row_indices(offsets)])
    )
    max_surprisal = reduce_rows(np.maximum, surprisal, offsets)
    total_surprisal = reduce_rows(
        np.add, surprisal * (surprisal >= -np.log(significance)), offsets
    )
    return np.column_stack(
        (np.ones(len(num_tokens)), np.log1p(max_surprisal), np.log1p(total_surprisal))
    )
