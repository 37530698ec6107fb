import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import expr

from reelfold.llm import exact_copies
from reelfold.llm.exact_copies import mark_exact_duplicates
from tests.llm import brute_force
from tests.llm.support import make_docs_df, with_conflicting_columns
from tests.support import assert_same_rows, rows


@pytest.mark.parametrize("rows_per_filter", [10_000, 700])
def test_duplicate_groups_match_brute_force(spark, without_broadcasts, rows_per_filter):
    rng, groups = random.Random(1), defaultdict(list)
    texts = {
        n: "".join(rng.choices("abé \n\x0b\xa0", k=n % 3 * 4)) for n in range(2000)
    }
    for doc_id in sorted(texts, key=lambda doc_id: (-len(texts[doc_id]), doc_id)):
        groups["".join(brute_force.words(texts[doc_id]))].append(doc_id)
    expected = [
        (doc_id, ids[0], len(ids), doc_id == ids[0], brute_force.digest(text))
        for text, ids in groups.items()
        for doc_id in ids
    ]
    assert_same_rows(
        mark_exact_duplicates(make_docs_df(spark, texts), rows_per_filter), expected
    )


def test_flags_cross_partition_duplicates_with_few_false_positives(spark):
    digests_df = spark.range(101_000, numPartitions=5).withColumn(
        "text_sha256", expr("sha2(string(id % 100000), 256)")
    )
    candidates_df = exact_copies._flag_candidate_duplicates(digests_df, 101_000).filter(
        "suspect"
    )
    assert (
        candidates_df.filter("id % 100000 < 1000").count() == 2000
        and candidates_df.count() < 2500
    )


def test_handles_edge_case_rows(spark):
    long_text = "é " * 1_000_000
    input_rows = [
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (None, "a"),
        (5, long_text),
        (4, long_text),
        (None, "b"),
    ]
    result_df = mark_exact_duplicates(
        with_conflicting_columns(make_docs_df(spark, input_rows))
    ).drop("text_sha256")
    assert rows(result_df) == [
        (None, None, 1, True),
        (None, 3, 3, False),
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 3, False),
        (3, 3, 3, True),
        (4, 4, 2, True),
        (5, 4, 2, False),
    ]
    assert rows(mark_exact_duplicates(make_docs_df(spark, {}))) == []
