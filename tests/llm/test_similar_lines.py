import random

import pytest

from reelfold.llm.similar_lines import LineSimilarityJoin
from reelfold.llm.token_sets import Jaccard
from tests.llm import brute_force
from tests.llm.support import (
    make_docs_df,
    apply_random_edits,
    make_dirty_docs_df,
    generate_words,
)
from tests.support import rows


@pytest.mark.parametrize("similarity, tile", [(0.8, 2048), (0.6, 8)])
def test_similarity_join_matches_brute_force(
    spark, without_broadcasts, similarity, tile
):
    rng = random.Random(tile)
    lines = [
        generate_words(rng, length, 30 + 9 * length)
        for length in [*range(14), 40, 150, 400] * 4
    ]
    for _ in range(500):
        source_line = rng.choice([lines[14], rng.choice(lines), rng.choice(lines)])
        lines.append(
            apply_random_edits(
                rng, source_line, rng.randrange(2 + len(source_line) // 3)
            )
        )
    rng.shuffle(lines)
    texts = {
        doc_id: "\n".join(map(" ".join, lines[doc_id::90]))
        for doc_id in rng.sample(range(90), 90)
    }
    matches = rows(
        LineSimilarityJoin(similarity, 4096, tile).matches(make_docs_df(spark, texts))
    )
    assert [row[:2] for row in matches] == brute_force.find_near_duplicate_lines(
        texts, similarity
    )
    word_sets = brute_force.build_line_word_sets(texts)
    for row in matches:
        assert row[2:] < row[:2] and brute_force.is_similar(
            word_sets[row[:2]], word_sets[row[2:]], similarity
        )


def test_large_near_duplicate_cluster_generates_few_candidate_pairs(spark, monkeypatch):
    common_text = " ".join(generate_words(random.Random(1), 30))
    pair_counts = []
    original_verify = Jaccard.verified

    def count_and_verify(self, pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(self, pairs_df, *args)

    monkeypatch.setattr(Jaccard, "verified", count_and_verify)
    docs_df = make_docs_df(
        spark, {doc_id: f"{common_text} page{doc_id}" for doc_id in range(3000)}
    )
    assert (
        LineSimilarityJoin(tile=256).matches(docs_df).count() == 2999
        and sum(pair_counts) < 4000
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_line = " ".join(f"w{i}" for i in range(200_000))
    texts = {
        1: "a b c d é\n\nsame\nSAME",
        2: "É d c b\n \nx\nb c d\n",
        3: "b c d é f",
        4: None,
        5: "",
        6: f"{long_line}\n{long_line} more" + "\nsame" * 50_000,
    }
    docs_df = make_dirty_docs_df(spark, texts)
    result_df = LineSimilarityJoin().remove_later(docs_df)
    assert sorted(result_df.columns) == sorted(docs_df.columns)
    assert rows(result_df, "doc_id", "text", "removed_lines") == [
        (1, "a b c d é\n\nsame", [3]),
        (2, " \nx\nb c d\n", [0]),
        (3, "", [0]),
        (4, None, []),
        (5, "", []),
        (6, long_line, list(range(1, 50_002))),
    ]
    assert rows(LineSimilarityJoin().remove_later(make_docs_df(spark, {}))) == []
