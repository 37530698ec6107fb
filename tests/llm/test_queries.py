"""Test corpus queries on generated tables against SQL, brute-force results or held-out labels."""

import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest

from reelfold.llm import queries, sql
from reelfold.llm.__main__ import main
from tests.llm import brute_force
from tests.llm.support import read_stored_texts
from tests.support import assert_same_rows, rows


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def fold(doc_ids: pd.Series, num_folds: int) -> pd.Series:
    return doc_ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds)


@pytest.mark.parametrize("name", sql.QUERY_NAMES)
def test_query_matches_reference_sql(spark, medium_dir, name):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{medium_dir}/documents.parquet'"
        )
        expected = connection.sql(sql.statement(name))
        result_df = getattr(queries, name)(spark, medium_dir)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


def test_packing_preserves_all_tokens_with_near_minimal_sequence_count(
    spark, small_dir
):
    ids_by_doc = brute_force.encode_texts(
        read_stored_texts(small_dir), queries.PACKING_TOKENIZER
    )
    expected = [
        (
            doc_id,
            start // 2048,
            start,
            len(ids[start : start + 2048]),
            checksum(ids[start : start + 2048]),
        )
        for doc_id, ids in ids_by_doc.items()
        for start in range(0, len(ids), 2048)
    ]
    packed_df = queries.packed_pieces(spark, small_dir)
    assert_same_rows(packed_df.select(packed_df.columns[:5]), expected)
    min_sequences = sum(map(len, ids_by_doc.values())) / 2048
    assert packed_df.select("sequence_id").distinct().count() < min_sequences + 2


def test_stored_token_ids_match_tokenizer_output(spark, small_dir):
    ids_by_doc = brute_force.encode_texts(
        read_stored_texts(small_dir), queries.FILE_TOKENIZER
    )
    expected = [
        (
            doc_id,
            sum(
                len(ids_by_doc[other_id])
                for other_id in ids_by_doc
                if other_id < doc_id
            ),
            len(ids),
            checksum(ids),
        )
        for doc_id, ids in ids_by_doc.items()
    ]
    assert_same_rows(queries.stored_token_ids(spark, small_dir), expected)


def test_license_is_identified_iff_document_has_notice(spark, medium_dir):
    licenses = dict(
        rows(queries.document_licenses(spark, medium_dir), "doc_id", "license")
    )
    texts = read_stored_texts(medium_dir)
    has_notice = {
        doc_id: "icense" in text or "rights" in text for doc_id, text in texts.items()
    }
    assert {
        doc_id: name not in (None, "Unknown") for doc_id, name in licenses.items()
    } == has_notice


def test_every_copied_benchmark_item_is_flagged(spark, medium_dir):
    contaminated_df = queries.benchmark_contamination(spark, medium_dir).where(
        "contaminated"
    )
    matches = {
        (doc_id, item_id)
        for doc_id, item_ids in rows(contaminated_df, "doc_id", "item_ids")
        for item_id in item_ids
    }
    texts = read_stored_texts(medium_dir)
    items = dict(pd.read_parquet(f"{medium_dir}/benchmark.parquet").values)
    assert (
        matches
        >= {
            (doc_id, item_id)
            for doc_id in texts
            for item_id in items
            if items[item_id] in texts[doc_id]
        }
        != set()
    )
    assert all(
        brute_force.overlap(texts[doc_id], items[item_id], 13, 3)
        for doc_id, item_id in matches
    )


def test_predicts_held_out_languages_without_label_leakage(spark, medium_dir, tmp_path):
    docs = pd.read_parquet(f"{medium_dir}/documents.parquet")
    masked_docs = docs.assign(lang=docs.lang.mask(fold(docs.doc_id, 3) == 1, "xx"))
    masked_docs.to_parquet(tmp_path / "documents.parquet")
    predictions = (
        queries.document_languages(spark, str(tmp_path)).toPandas().merge(docs)
    )
    assert len(predictions) == len(docs) and predictions.held_out.equals(
        fold(predictions.doc_id, 3) == 1
    )
    assert predictions.score.between(0, 1).all() and "xx" not in set(
        predictions.lang_pred
    )
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.99


def test_predicts_held_out_toxicity_without_label_leakage(spark, medium_dir, tmp_path):
    labels = pd.read_parquet(f"{medium_dir}/labels.parquet")
    flipped_labels = labels.assign(
        toxic=labels.toxic.mask(fold(labels.doc_id, 4) == 2, 1 - labels.toxic)
    )
    flipped_labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    scores_df = queries.toxicity_scores(spark, medium_dir).drop("passages")
    assert_same_rows(
        queries.toxicity_scores(spark, str(tmp_path)).drop("passages"), rows(scores_df)
    )
    predictions = scores_df.where("held_out").toPandas().merge(labels)
    assert predictions.predicted.tolist() == (predictions.score >= 0.3).tolist()
    positive_rates = predictions.groupby("toxic").predicted.mean()
    assert positive_rates[0] <= 0.05 and positive_rates[1] >= 0.6


def test_query_runs_from_cli(spark, small_dir, tmp_path):
    main(["exact_dedup", "--data-dir", small_dir, "--save", f"{tmp_path}/marked"])
    assert len(pd.read_parquet(tmp_path / "marked")) == len(
        read_stored_texts(small_dir)
    )
