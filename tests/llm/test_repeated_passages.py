import random

import numpy as np
import pytest

from reelfold.llm.repeated_passages import RepeatedPassageFinder
from reelfold.llm.suffix_trees import SuffixTree
from tests.llm import brute_force
from tests.llm.support import (
    make_docs_df,
    apply_random_edits,
    make_dirty_docs_df,
    generate_words,
)
from tests.support import rows


def assert_equals_brute_force(finder, docs_df, texts):
    expected = brute_force.remove_repeated_passages(texts, finder.min_words)
    word_counts = {
        doc_id: len(brute_force.words(text)) for doc_id, text in texts.items()
    }
    actual = [
        (doc_id, brute_force.words(text), *rest)
        for doc_id, text, *rest in rows(finder.remove(docs_df))
    ]
    assert actual == [
        (
            doc_id,
            expected[doc_id],
            word_counts[doc_id],
            word_counts[doc_id] - len(expected[doc_id]),
        )
        for doc_id in sorted(texts)
    ]


def test_suffixes_share_nodes_up_to_common_prefix_length():
    tree = SuffixTree.build(
        np.array([[1, 2, 3], [300, 2, 3], [1, 2, 0], [1, 2, 3], [1, 2, 0]])
    )
    assert sorted(tree.branch_depths) == [0, 0, 2, 2, 3]
    assert [len(set(tree.nodes_at(depth))) for depth in range(5)] == [1, 2, 2, 4, 5]


@pytest.mark.parametrize(
    "width, vocabulary, group", [(50, 900, 32), (12, 3, 160), (1, 900, 64)]
)
def test_matches_brute_force_for_any_suffix_grouping(
    spark, without_broadcasts, width, vocabulary, group
):
    rng = random.Random(width)
    common_passage, *passages = (
        generate_words(rng, 2 * width + 9, vocabulary) for _ in range(12)
    )
    texts = {}
    for doc_id in rng.sample(range(-50, 500), 120):
        parts = [
            apply_random_edits(rng, rng.choice(passages), rng.randrange(3)),
            common_passage * (doc_id % 3 == 0),
        ]
        parts += [
            generate_words(rng, rng.randrange(30), vocabulary),
            ["la"] * rng.randrange(width + 9),
        ]
        texts[doc_id] = " ".join(sum(rng.sample(parts, 4), []))
    assert_equals_brute_force(
        RepeatedPassageFinder(width, group), make_docs_df(spark, texts), texts
    )


def test_removes_only_full_windows_repeated_from_earlier_documents(spark):
    words = [f"w{i}" for i in range(50)]
    texts = {
        1: " ".join(words * 2),
        2: " ".join(words[1:]),
        3: "Keep\tthis " + "\n".join(words) + "  and\nthis ",
        4: " ".join(words).upper(),
    }
    docs_df = make_docs_df(spark, texts)
    assert rows(RepeatedPassageFinder().repeats(docs_df)) == [(3, 2, 52)]
    deduplicated_texts = dict(
        rows(RepeatedPassageFinder().remove(docs_df), "doc_id", "text")
    )
    assert deduplicated_texts == texts | {3: "Keep\tthis and\nthis "}


def test_handles_edge_case_rows(spark):
    long_text = " ".join(generate_words(random.Random(1), 250_000))
    texts = {
        7: long_text,
        8: f"é\xa0{long_text} end",
        1: None,
        2: "",
        3: " \n",
        4: "a " * 60,
        5: "a " * 60,
    }
    assert_equals_brute_force(
        RepeatedPassageFinder(), make_dirty_docs_df(spark, texts), texts
    )
    assert rows(RepeatedPassageFinder().remove(make_docs_df(spark, {}))) == []
