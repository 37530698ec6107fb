"""Tests for language identification, using synthetic languages with their own syllable sets."""

import random
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelfold.llm.arrays import offsets_of
from reelfold.llm.languages import LanguageModel
from reelfold.llm.viterbi import viterbi_decode
from tests.llm.support import make_docs_df, with_conflicting_columns
from tests.support import make_df, rows

SYLLABLES = {"ka": "ka ti ku ma", "zo": "zö ren sch ma", "ry": "ры бо да ни"}
SCHEMA = "lang string, text string"


def generate_sentence(language: str, num_words: int) -> str:
    rng = random.Random(num_words)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        (language, generate_sentence(language, 300)) for language in [*SYLLABLES, "ka"]
    ]
    training_rows += [(None, "qqq"), ("und", "qqq"), ("xx", None), ("xx", "123")]
    return LanguageModel.fit(
        with_conflicting_columns(make_df(spark, SCHEMA, training_rows))
    )


def identify(spark, model, *texts):
    docs_df = make_docs_df(spark, list(enumerate(texts)))
    return [
        prediction
        for _, prediction in sorted(
            docs_df.select("doc_id", model.identify("text")).collect()
        )
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), max_size=5), st.integers(0, 6), st.integers(0, 1000))
def test_viterbi_finds_optimal_path(lengths, penalty, seed):
    offsets = offsets_of(lengths)
    scores = (
        np.random.default_rng(seed).integers(-5, 1, (offsets[-1], 3)).astype(np.float32)
    )
    paths = viterbi_decode(scores, offsets, penalty)

    def score_path(path, start):
        switches = sum(a != b for a, b in pairwise(path))
        return (
            sum(scores[start + n, label] for n, label in enumerate(path))
            - penalty * switches
        )

    for start, stop in pairwise(offsets):
        best_score = max(
            score_path(path, start) for path in product(range(3), repeat=stop - start)
        )
        assert score_path(paths[start:stop], start) == best_score


def test_labels_each_span_of_mixed_language_text(spark, model):
    parts = [
        ("ka", generate_sentence("ka", 10)),
        ("zo", generate_sentence("zo", 30)),
        ("ry", "РЫБО"),
        ("und", "中文"),
    ]
    text = "😀 " + ", ".join(part for _, part in parts)
    (prediction,) = identify(spark, model, text)
    assert [
        (span.lang, text[span.start : span.stop]) for span in prediction.spans
    ] == parts
    assert prediction.lang == "zo" and 0.7 < prediction.score < 0.8


def test_single_foreign_word_does_not_switch_language(spark, model):
    (prediction,) = identify(
        spark,
        model,
        f"{generate_sentence('ka', 9)} schrenzö {generate_sentence('ka', 8)}",
    )
    assert [span.lang for span in prediction.spans] == [
        "ka"
    ] and prediction.score > 0.99


def test_handles_edge_case_texts(spark, model):
    assert model.languages == ("ka", "zo", "ry")
    long_text = f"{generate_sentence('ka', 30_000)} {generate_sentence('ry', 40_000)}"
    predictions = identify(
        spark, model, None, "", "12 ²!", "中文", "щ", long_text, "k" * 300_000
    )
    assert [row.lang for row in predictions] == [
        "und",
        "und",
        "und",
        "ka",
        "ry",
        "ry",
        "ka",
    ]
    assert [round(row.score, 2) for row in predictions] == [0, 0, 0, 0, 1, 0.57, 1]


def test_keeps_only_identified_rows_unchanged(spark, model):
    input_rows = [
        (1, "kati"),
        (1, "kati"),
        (None, "рыбо"),
        (2, None),
        (3, "中文 中文 中文 ka"),
        (4, "?"),
    ]
    docs_df = with_conflicting_columns(make_docs_df(spark, input_rows))
    assert rows(model.keep_identified(docs_df)) == rows(docs_df)[:3]
    assert rows(model.keep_identified(make_docs_df(spark, {}))) == []


def test_model_without_training_data_predicts_undetermined(spark):
    empty_model = LanguageModel.fit(make_df(spark, SCHEMA, []))
    (prediction,) = identify(spark, empty_model, "kati")
    assert (prediction.lang, prediction.score) == ("und", 0)
    assert rows(
        empty_model.keep_identified(make_docs_df(spark, {1: "kati", 2: "12"}))
    ) == [(1, "kati")]
