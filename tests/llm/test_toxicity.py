"""Tests for toxicity scoring. All toxic and non-toxic words are synthetic."""

import random
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelfold.llm.segments import ExtremeValues, find_maximal_segments
from reelfold.llm.toxicity import ToxicityModel
from tests.llm.support import make_docs_df, make_dirty_docs_df, with_conflicting_columns
from tests.support import make_df

INSULTS = ["blörg", "snarf", "grubwit", "dunderoo"]
LABEL_SCHEMA = "doc_id long, toxic int"


def generate_non_toxic_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices("aeimnt", k=3)) for _ in range(count)]


def find_max_scoring_segments(scores, offset=0):
    """Find the highest-scoring segment (shortest on ties), then recurse to its left and right."""
    spans = [(start, stop) for stop in range(len(scores) + 1) for start in range(stop)]
    start, stop = max(
        spans,
        key=lambda span: (sum(scores[span[0] : span[1]]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[start:stop]) <= 0:
        return []
    segment = (offset + start, offset + stop - 1, sum(scores[start:stop]))
    return [
        *find_max_scoring_segments(scores[:start], offset),
        segment,
        *find_max_scoring_segments(scores[stop:], offset + stop),
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng, texts = random.Random(1), {}
    for doc_id in range(600):
        words = generate_non_toxic_words(rng, 100) + rng.choices(
            INSULTS, k=3 * (doc_id % 5 == 0)
        )
        texts[doc_id] = " ".join(rng.sample(words, len(words)))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in texts]
    labels += [(0, 1), (5, 0), (1, None), (None, 1), (2, 7), (9999, 1), (600, 0)]
    labels_df = with_conflicting_columns(make_df(spark, LABEL_SCHEMA, labels))
    return ToxicityModel.fit(make_dirty_docs_df(spark, texts | {600: None}), labels_df)


def assess(spark, model, *texts):
    docs_df = make_docs_df(spark, list(enumerate(texts)))
    return [
        prediction
        for _, prediction in sorted(
            docs_df.select("doc_id", model.assess("text")).collect()
        )
    ]


@given(st.lists(st.integers(-4, 4), max_size=18))
def test_maximal_segments_match_brute_force(scores):
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    prefix_sums = [0, *accumulate(scores)]
    segments = find_maximal_segments(
        (prefix_sums[i], prefix_sums[i + 1]) for i in positive_indices
    )
    assert [
        (positive_indices[first], positive_indices[last], score)
        for first, last, score in segments
    ] == find_max_scoring_segments(scores)


def test_p_values_are_calibrated_on_random_scores():
    rng = np.random.default_rng(1)

    def sample_segment_scores(count):
        prefix_sums = np.cumulative_sum(
            rng.normal(-1, 1.5, count), include_initial=True
        )
        positive_steps = (
            (low, high) for low, high in zip(prefix_sums, prefix_sums[1:]) if high > low
        )
        return np.array([score for *_, score in find_maximal_segments(positive_steps)])

    null_distribution = ExtremeValues.fit(sample_segment_scores(100_000), 100_000)
    for count in (100, 1000):
        max_scores = np.array([sample_segment_scores(count).max() for _ in range(500)])
        assert 0.04 < np.mean(null_distribution.p_value(max_scores, count) <= 0.1) < 0.2


def test_detects_every_toxic_passage_in_long_text(spark, model):
    clean_text = " ".join(generate_non_toxic_words(random.Random(2), 150_000))
    toxic_passages = [
        f"{words} {words} man {words}" for words in ("BLÖRG, snarf", "grubwit blörg")
    ]
    text = f"😀 {clean_text} {toxic_passages[0]}! {clean_text} {toxic_passages[1]}"
    toxic_result, clean_result = assess(spark, model, text, clean_text)
    assert [
        text[passage.start : passage.stop] for passage in toxic_result.passages
    ] == toxic_passages
    assert (
        toxic_result.score > 0.9
        and clean_result.score < 0.1
        and clean_result.passages == []
    )


def test_texts_without_words_score_as_non_toxic(spark, model):
    assert (
        len(
            {
                tuple(map(str, row))
                for row in assess(spark, model, None, "", "?!", "man")
            }
        )
        == 1
    )
    assert assess(spark, model) == []


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)], [(1, 0), (2, 0)]])
def test_score_is_constant_when_training_data_lacks_a_class(spark, labels):
    docs_df = make_docs_df(spark, {1: "snarf snarf", 2: "snarf man"})
    degenerate_model = ToxicityModel.fit(docs_df, make_df(spark, LABEL_SCHEMA, labels))
    first, second = assess(spark, degenerate_model, "snarf", "")
    assert first == second and 0 < first.score < 1
