"""Test the operators' vectorized helpers against pure Python reference implementations."""

from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from reelfold.llm.arrays import split_by_weight
from reelfold.llm.counts import count_features
from reelfold.llm.letters import extract_letter_words, build_script_table
from reelfold.llm.token_sets import Jaccard
from reelfold.llm.words import hash_phrases, split_words
from tests.llm import brute_force
from tests.llm.support import make_docs_df

SCRIPTS = build_script_table()
TEXT_FRAGMENTS = [
    "a",
    "B",
    "é",
    "я",
    "中",
    "1",
    "\0",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\xa0",
    "x" * 7,
    "y" * 39,
]
TEXTS = st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))


@given(TEXTS)
def test_word_and_phrase_hashes_match_iff_inputs_are_equal(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in brute_force.words(text)]
    assert words.counts.tolist() == [len(brute_force.words(text)) for text in texts]
    word_hashes = words.hashes()
    bigrams = list(zip(expected, expected[1:]))
    bigram_hashes = hash_phrases(word_hashes, np.arange(len(bigrams)), 2)
    for items, hashes in ((expected, word_hashes), (bigrams, bigram_hashes)):
        assert len(set(items)) == len(set(hashes)) == len(set(zip(items, hashes)))


@given(TEXTS)
def test_letter_words_split_at_script_boundaries(texts):
    words = extract_letter_words(pa.array(texts, pa.string()), SCRIPTS)
    script_runs = (
        run for text in texts for run in groupby(text, lambda char: SCRIPTS[ord(char)])
    )
    expected = ["".join(letters) for script, letters in script_runs if script]
    assert [
        "".join(texts)[start:end] for start, end in zip(words.starts, words.ends)
    ] == expected


@given(st.sampled_from([0.5, 0.8, 0.85, 1.0]), st.integers(1, 200), st.integers(1, 200))
def test_minimum_overlap_is_exact_at_threshold(similarity, left_size, right_size):
    min_overlap = Jaccard.at_least(similarity).overlap(left_size, right_size)
    percent = round(100 * similarity)
    meets_threshold = [
        100 * n >= percent * (left_size + right_size - n)
        for n in (min_overlap - 1, min_overlap)
    ]
    assert meets_threshold == [False, True]


def test_split_by_weight_puts_oversized_item_in_its_own_chunk():
    chunks = split_by_weight(np.array([0, 2, 3, 9, 1, 0]), 5)
    assert [(chunk.start, chunk.stop) for chunk in chunks] == [(0, 3), (3, 4), (4, 6)]


def test_feature_counts_are_aggregated_across_tasks(spark):
    def extract_features(batch):
        yield "ids", (batch["doc_id"].to_numpy() % 3 * 5000).astype(np.uint64), 2

    counts = count_features(
        make_docs_df(spark, dict.fromkeys(range(30), "")), extract_features, 8192
    )["ids"]
    assert {bucket: counts[bucket] for bucket in counts.nonzero()[0]} == {
        0: 20,
        1808: 20,
        5000: 20,
    }
