import random
from itertools import product

import pytest

from reelfold.llm.near_duplicates import ShingleJoin
from reelfold.llm.token_sets import Jaccard
from tests.llm import brute_force
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_docs_df,
    apply_random_edits,
    make_dirty_docs_df,
    generate_words,
)
from tests.support import make_df, rows


def generate_near_duplicates(seed: int) -> dict[int, str]:
    """Generate chains and clusters of edited documents, some with shared boilerplate.

    Pairwise similarities fall both above and below the threshold.
    """
    rng = random.Random(seed)
    footer = generate_words(rng, 9)
    versions = [
        generate_words(rng, length, 60) + footer * (length % 2)
        for length in range(1, 120, 7)
    ]
    versions += [
        apply_random_edits(rng, versions[-1], rng.randrange(5)) for _ in range(70)
    ]
    for _ in range(120):
        versions.append(
            apply_random_edits(
                rng, rng.choice(versions[:17] + versions[87:]), rng.randrange(3)
            )
        )
    return dict(
        zip(rng.sample(range(-99, 999), len(versions)), map(" ".join, versions))
    )


@pytest.mark.parametrize("width, similarity", [(4, 0.85), (2, 0.6)])
def test_components_match_brute_force(spark, without_broadcasts, width, similarity):
    texts = generate_near_duplicates(width)
    join = ShingleJoin(width, similarity, count_slots=4096, tile=8)
    component_ids = brute_force.components(texts, width, similarity)
    expected = [
        (n, len(brute_force.shingles(texts[n], width)), component_ids[n])
        for n in sorted(texts)
    ]
    assert (
        rows(join.components(make_docs_df(spark, texts)).drop("class_id")) == expected
    )


def test_links_and_classes_cover_all_similar_pairs(spark):
    texts = generate_near_duplicates(1)
    links_df, members_df = ShingleJoin().links(make_docs_df(spark, texts))
    class_ids = dict(rows(members_df, "doc_id", "class_id"))
    pairs = ({class_ids[a], class_ids[b]} for a, b in brute_force.links(texts, 5, 0.8))
    assert rows(links_df) == sorted(
        {(max(pair), min(pair)) for pair in pairs if len(pair) == 2}
    )


def test_links_document_to_its_only_truncated_or_extended_copy(spark):
    texts, join = {}, ShingleJoin(4, 0.85)
    for pair_id, (size, percent) in enumerate(
        product((7, 20, 100, 400), range(83, 96))
    ):
        words = [f"p{pair_id}w{i}" for i in range(size + 3)]
        versions = [words, words[: size * percent // 100 + 3]][:: (-1) ** pair_id]
        texts |= {
            2 * pair_id + n: " ".join(version) for n, version in enumerate(versions)
        }
    docs_df = make_docs_df(spark, texts)
    assert set(rows(join.links(docs_df)[0])) == brute_force.links(texts, 4, 0.85)
    component_ids = dict(rows(join.components(docs_df), "doc_id", "component_id"))
    assert component_ids == brute_force.components(texts, 4, 0.85)


def test_extends_prefix_only_when_it_prunes_candidates(spark):
    two_frequent_tokens = [
        (1, 100, i, i, 500 if i > 18 else 1) for i in (*range(9), 19, 20)
    ]
    all_frequent_tokens = [(2, 100, i, i, 500) for i in range(26)]
    mostly_unique_tokens = [(3, 100, i, i, 500) for i in (19, 20)]
    schema = "doc_id long, size long, position int, token long, others long"
    shared_tokens_df = make_df(
        spark, schema, two_frequent_tokens + all_frequent_tokens + mostly_unique_tokens
    )
    assert set(
        rows(ShingleJoin()._with_matches(shared_tokens_df), "doc_id", "matches")
    ) == {(1, 3), (2, 1)}


def test_connects_large_cluster_without_verifying_all_pairs(spark, monkeypatch):
    rng = random.Random(2)
    pair_counts = []
    original_verify = Jaccard.verified
    base_words = generate_words(rng, 300)
    texts = {
        doc_id: " ".join(apply_random_edits(rng, base_words, 2))
        for doc_id in range(600)
    }

    def count_and_verify(self, pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(self, pairs_df, *args)

    monkeypatch.setattr(Jaccard, "verified", count_and_verify)
    assert set(
        rows(ShingleJoin().components(make_docs_df(spark, texts)), "component_id")
    ) == {(0,)}
    assert sum(pair_counts) < 3 * len(texts)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    base_words = [f"w{i}" for i in range(23)]
    long_doc_words = generate_words(random.Random(3), 250_000)
    texts = {
        9: " ".join(base_words),
        10: "\t".join(base_words[3:]).upper(),
        11: " ".join(base_words[:19]),
    }
    texts |= {
        1: None,
        2: "",
        3: " ",
        4: "A b",
        5: "a  B",
        6: "É b",
        7: "é b",
        8: "a b a b a b a",
    }
    texts |= {12: " ".join(long_doc_words), 13: " ".join(long_doc_words[9:])}
    join = ShingleJoin(4, 0.85)
    docs_df = make_dirty_docs_df(spark, texts)
    deduplicated_df = join.keep_one_per_group(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (n, texts[n], *CONFLICTING_COLUMNS, "a.b")
        for n in (1, 2, 3, 4, 6, 7, 8, 9, 11, 12)
    ]
    assert rows(deduplicated_df) == expected
    assert rows(join.components(make_docs_df(spark, {}))) == []
