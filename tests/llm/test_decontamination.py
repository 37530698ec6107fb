"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import random
import re
from itertools import combinations

import pytest

from reelfold.llm.decontamination import SpacedSeeds
from reelfold.storage import scratch
from tests.llm import brute_force
from tests.llm.support import (
    make_docs_df,
    make_dirty_docs_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import make_df, rows

BENCHMARK_WORDS = [f"q{i}" for i in range(20)]


def make_benchmark_df(spark, items):
    return make_df(spark, "item_id long, text string", items)


def test_overlaps_match_brute_force(spark, without_broadcasts):
    rng = random.Random(1)
    items = [
        generate_words(rng, length, 300) for length in (5, 6, 9, 13, 14, 17, 20, 30, 45)
    ]
    texts = {}
    for doc_id in range(400):
        substitution_rate, item = rng.choice([0, 0.1, 0.2, 0.3]), rng.choice(items)
        noisy_copy = [
            word if rng.random() >= substitution_rate else "x"
            for word in item[rng.randrange(3) :]
        ]
        texts[doc_id] = " ".join(
            generate_words(rng, rng.randrange(4))
            + noisy_copy
            + generate_words(rng, doc_id % 3)
        )
    item_rows = list(enumerate(map(" ".join, items)))
    overlaps_df = SpacedSeeds().overlaps(
        make_docs_df(spark, texts), make_benchmark_df(spark, item_rows)
    )
    expected = [
        (n, k)
        for n in texts
        for k, item_text in item_rows
        if brute_force.overlap(texts[n], item_text, 13, 3)
    ]
    assert (
        set(rows(overlaps_df, "doc_id", "item_id")) == set(expected)
        and 50 < overlaps_df.count() < 350
    )


def test_locates_overlap_despite_case_punctuation_and_substitutions(spark):
    noisy_copy = [
        "other" if i % 5 == 4 else word.upper()
        for i, word in enumerate(BENCHMARK_WORDS)
    ]
    docs_df = make_docs_df(
        spark,
        {
            1: "Solve this:\n" + ", ".join(noisy_copy[2:]),
            2: " ".join(BENCHMARK_WORDS[:12]),
        },
    )
    overlaps_df = SpacedSeeds().overlaps(
        docs_df, make_benchmark_df(spark, [(7, " ".join(BENCHMARK_WORDS))])
    )
    assert rows(overlaps_df) == [(1, 7, 2, 2, 17, 14)]


def test_matches_short_items_with_allowed_substitutions_at_any_position(spark):
    max_substitutions = {
        6: 1,
        7: 1,
        8: 1,
        9: 2,
        10: 2,
        11: 2,
        12: 2,
        13: 3,
        14: 3,
        15: 3,
        16: 3,
    }
    items = {
        length: [f"i{length}q{i}" for i in range(length)]
        for length in max_substitutions
    }
    texts, expected = [], []
    for length, item in items.items():
        for replaced in [
            *combinations(item, max_substitutions[length]),
            item[: max_substitutions[length] + 1],
        ]:
            if len(replaced) == max_substitutions[length]:
                expected.append((len(texts), length, length - len(replaced)))
            texts.append(
                " ".join(["see", *("x" if w in replaced else w for w in item), "here"])
            )
    benchmark_df = make_benchmark_df(
        spark, [(length, " ".join(item)) for length, item in items.items()]
    )
    overlaps_df = SpacedSeeds().overlaps(
        make_docs_df(spark, list(enumerate(texts))), benchmark_df
    )
    assert overlaps_df.count() == len(expected)
    assert rows(overlaps_df, "doc_id", "item_id", "n_equal") == expected


def test_lowering_min_item_words_matches_very_short_items(spark):
    docs_df = make_docs_df(spark, {1: "so a b c", 2: "so a x c", 3: "so d"})
    benchmark_df = make_benchmark_df(spark, [(7, "a b c"), (8, "d")])
    overlaps_df = SpacedSeeds(min_item_words=1).overlaps(docs_df, benchmark_df)
    assert rows(overlaps_df, "doc_id", "item_id") == [(1, 7), (3, 8)]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="masks miss"):
        SpacedSeeds(masks=("11111",))


def test_handles_edge_case_rows_without_python_udfs(spark, monkeypatch):
    plans = []
    original_write = scratch.replace_parquet

    def capture_plan_and_write(df, *args):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_write(df, *args)

    monkeypatch.setattr(scratch, "replace_parquet", capture_plan_and_write)
    item = " ".join(BENCHMARK_WORDS)
    non_ascii_item = "é " * 14
    texts = {1: "w " * 200_000 + item, 2: None, 3: "", 4: non_ascii_item, 5: item}
    items = [
        (1, item),
        (1, item),
        (2, item),
        (None, non_ascii_item),
        (3, None),
        (4, ""),
    ]
    docs_df = make_dirty_docs_df(spark, texts)
    benchmark_df = with_conflicting_columns(make_benchmark_df(spark, items))
    assert rows(SpacedSeeds().flag(docs_df, benchmark_df)) == [
        (1, True, [1, 2], 20),
        (2, False, [], 0),
        (3, False, [], 0),
        (4, True, [], 14),
        (5, True, [1, 2], 20),
    ]
    assert rows(SpacedSeeds().keep_clean(docs_df, benchmark_df)) == rows(
        docs_df.where("doc_id IN (2, 3)")
    )
    assert plans and not re.search("Python|Arrow|Pandas", "".join(plans))


def test_empty_tables(spark):
    docs_df = make_docs_df(spark, {1: " ".join(BENCHMARK_WORDS)})
    benchmark_df = docs_df.toDF("item_id", "text")
    assert rows(SpacedSeeds().flag(docs_df, benchmark_df.limit(0))) == [
        (1, False, [], 0)
    ]
    assert rows(SpacedSeeds().flag(docs_df.limit(0), benchmark_df)) == []
