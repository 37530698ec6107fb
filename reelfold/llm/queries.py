"""Queries that run each corpus operator on the full `documents` table in a data directory.

Token ids and passage-deduplicated texts are reported as checksums.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, regexp_replace, sha2, size, trim

from reelfold.llm import packing, token_files
from reelfold.llm.corpus import read_corpus, read_table
from reelfold.llm.decontamination import SpacedSeeds
from reelfold.llm.encoding import Encoder, resolve_tokenizer_path
from reelfold.llm.exact_copies import mark_exact_duplicates
from reelfold.llm.languages import LanguageModel
from reelfold.llm.licenses import scan_licenses
from reelfold.llm.near_duplicates import ShingleJoin
from reelfold.llm.repeated_passages import RepeatedPassageFinder
from reelfold.llm.similar_lines import LineSimilarityJoin
from reelfold.llm.toxicity import ToxicityModel
from reelfold.llm.words import WHITESPACE_PATTERN
from reelfold.storage.scratch import create_temporary_folder

PACKING_TOKENIZER = "word_bpe_49k.json"
FILE_TOKENIZER = "byte_bpe_50k.json"


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses named in each document's license notices."""
    return scan_licenses(read_corpus(spark, data_dir))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return the placement of each piece."""
    encoder = Encoder(spark, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir))
    pieces = packing.split_into_pieces(read_corpus(spark, data_dir), encoder)
    return packing.pack_pieces(_with_checksum(pieces))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document and hash the remaining text."""
    deduplicated = RepeatedPassageFinder(min_words=50).remove(
        read_corpus(spark, data_dir)
    )
    normalized_text = trim(
        regexp_replace("text", rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " ")
    )
    return deduplicated.withColumn("kept_sha256", sha2(normalized_text, 256)).drop(
        "text"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.85 on four-word shingles."""
    return ShingleJoin(shingle_words=4, similarity=0.85).components(
        read_corpus(spark, data_dir)
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that share at least 80% of their words with an earlier line."""
    deduplicated = LineSimilarityJoin().remove_later(read_corpus(spark, data_dir))
    n_removed = size("removed_lines").cast("long").alias("n_removed")
    return deduplicated.select("doc_id", n_removed, "removed_lines", "text")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark which document to keep among those whose texts differ only in whitespace."""
    return mark_exact_duplicates(read_corpus(spark, data_dir))


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to Simple-8b files, then read them back and checksum each document."""
    token_dir = output_dir or create_temporary_folder(spark)
    encoder = Encoder(spark, resolve_tokenizer_path(FILE_TOKENIZER, tokenizer_dir))
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), encoder, token_dir
    )
    return _with_checksum(token_files.read_token_files(spark, token_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(1, of=3)
    prediction = LanguageModel.fit(docs.filter(~held_out)).identify("text")
    return docs.select("doc_id", held_out, prediction.alias("found")).selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score", "found.spans"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a passage from the `benchmark` table and list the matched items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return SpacedSeeds().flag(read_corpus(spark, data_dir), benchmark)


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document for toxicity, holding out a quarter of `labels` from training."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(2, of=4)
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select("doc_id", held_out, model.assess("text").alias("found"))
    predicted = (col("found.score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", "held_out", "found.score", predicted, "found.passages"
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold).alias("held_out")


def _with_checksum(rows: DataFrame) -> DataFrame:
    return rows.withColumn("ids_crc32", crc32("ids")).drop("ids")
