"""End-to-end tests for the corpus pipeline stages. All texts are synthetic."""

from itertools import product

import pytest

import corpus_pipeline
from reelfold.storage import scratch
from tests.llm import brute_force
from tests.llm.support import make_docs_df, with_conflicting_columns
from tests.support import make_df, rows
from tests.test_lost_executors import simulate_executor_loss

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(first_letter: str, count: int) -> list[str]:
    return [
        "".join(letters)
        for letters in product(first_letter, "aeiou", "klmnprst", "aeiou")
    ][:count]


ITEM = " ".join(words("b", 20))
FOOTER = " ".join(words("f", 10))
STORY = words("s", 120)
TEXTS = {
    1: " ".join(STORY) + "\n" + FOOTER,
    2: "12345 !!!",
    3: FOOTER + " again",
    4: "\n".join(" ".join(STORY[start : start + 30]) for start in range(0, 120, 30)),
    5: "see " + ITEM,
    6: " ".join(words("d", 40)) + "\n" + FOOTER,
    7: None,
    8: "",
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    input_rows = [
        (doc_id, text, "xx" if doc_id % 6 else None, None, len(text or ""))
        for doc_id, text in TEXTS.items()
    ]
    input_rows += [input_rows[0], (None, "nameless words", "xx", "web", None)]
    with_conflicting_columns(make_df(spark, SCHEMA, input_rows)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    benchmark_df = make_df(spark, "item_id long, text string", [(1, ITEM)])
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_drops_expected_documents(spark, data_dir, tmp_path):
    docs_df, ids_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(f"{tmp_path}/{name}")
        input_df, docs_df = docs_df, spark.read.parquet(f"{tmp_path}/{name}")
        assert docs_df.dtypes == input_df.dtypes
        ids_by_stage.append([doc_id for (doc_id,) in rows(docs_df, "doc_id")])
    assert ids_by_stage == [[None, 1, 1, 3, 4, 5, 6], [1, 4, 5, 6], [1, 5, 6], [1, 6]]
    expected_texts = [TEXTS[1], TEXTS[6].partition("\n")[0]]
    assert rows(docs_df, "text", "n_chars") == [
        (text, len(text)) for text in sorted(expected_texts)
    ]


def test_drops_single_near_duplicate_up_to_20_percent_shorter(spark, data_dir):
    texts = {}
    for num_removed in range(10, 22):
        original = [f"c{num_removed}w{i}" for i in range(104)]
        texts |= {
            num_removed: " ".join(original),
            100 + num_removed: " ".join(original[:-num_removed]),
        }
    deduplicated_df = corpus_pipeline.drop_near_duplicates(
        spark, make_docs_df(spark, texts), data_dir
    )
    assert [doc_id for (doc_id,) in rows(deduplicated_df, "doc_id")] == [
        *range(10, 22),
        121,
    ]


def test_pipeline_recovers_from_executor_loss_after_each_step(
    spark, data_dir, monkeypatch
):
    original_write = scratch.replace_parquet

    def write_with_executor_loss(*args):
        stored_df = original_write(*args)
        simulate_executor_loss(spark)
        return stored_df

    monkeypatch.setattr(scratch, "replace_parquet", write_with_executor_loss)
    token_ids = brute_force.encode_texts(
        {1: TEXTS[1], 6: TEXTS[6].partition("\n")[0]}, "word_bpe_49k.json"
    )
    packed_rows = rows(
        corpus_pipeline.run(spark, data_dir), "doc_id", "length", "offset"
    )
    assert packed_rows == [
        (1, len(token_ids[1]), 0),
        (6, len(token_ids[6]), len(token_ids[1])),
    ]


def test_every_stage_handles_empty_input(spark, data_dir):
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert rows(stage(spark, make_df(spark, SCHEMA, []), data_dir)) == []
