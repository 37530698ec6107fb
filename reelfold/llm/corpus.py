"""Read, normalize and deduplicate documents, and join per-document results back to them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, max_by, struct

from reelfold.functions import ColumnOrName
from reelfold.operators.joins import broadcast_if_small
from reelfold.sources.tables import SPREAD_BYTES_PER_CORE, raw_path, require_raw
from reelfold.storage import files


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    require_raw(spark, data_dir, [name])
    return spark.read.parquet(raw_path(data_dir, name))


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `documents`, repartitioning across all cores if it is too small for a parallel scan."""
    docs = read_table(spark, data_dir, "documents")
    is_small = (
        files.get_total_bytes(spark, raw_path(data_dir, "documents"))
        < SPREAD_BYTES_PER_CORE
    )
    return (
        docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
        if is_small
        else docs
    )


def clean_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, preserving all columns.

    Rows with a null id are dropped because results cannot be joined back to them. For duplicate
    ids, a row with the lexicographically greatest text is kept. If ids are already unique, the
    check reads only the id column and no text is shuffled.
    """
    valid_df = docs.filter(col("doc_id").isNotNull())
    duplicate_ids = (
        valid_df.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return valid_df
    max_row = max_by(struct("*"), clean_text("text")).alias("row")
    deduped_df = (
        valid_df.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_row)
    )
    unique_df = valid_df.join(duplicate_ids, "doc_id", "left_anti")
    return (
        valid_df.limit(0).unionByName(unique_df).unionByName(deduped_df.select("row.*"))
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), clean_text("text").alias("text"))


def documents(docs: DataFrame) -> DataFrame:
    """Normalize `docs` to two columns: a unique long `doc_id` and a non-null `text`."""
    return deduplicate_by_doc_id(select_id_and_text(docs))


def attach(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join materialized results, one row per `doc_id`, to the documents.

    Small results are broadcast to avoid shuffling the text.
    """
    if how in ("left_semi", "left_anti"):
        results = results.select("doc_id")
    results = broadcast_if_small(
        results.withColumn("doc_id", col("doc_id").cast("long"))
    )
    joined_df = docs.join(results, docs["doc_id"] == results["doc_id"], how)
    return (
        joined_df
        if how in ("left_semi", "left_anti")
        else joined_df.drop(results["doc_id"])
    )
