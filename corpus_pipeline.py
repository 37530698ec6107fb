"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous stage. All stages except the last preserve their
input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, size, when

from reelfold.llm import packing
from reelfold.llm.corpus import read_corpus, read_table
from reelfold.llm.decontamination import SpacedSeeds
from reelfold.llm.encoding import Encoder, resolve_tokenizer_path
from reelfold.llm.languages import LanguageModel
from reelfold.llm.near_duplicates import ShingleJoin
from reelfold.llm.queries import PACKING_TOKENIZER
from reelfold.llm.similar_lines import LineSimilarityJoin
from reelfold.llm.words import WORD_PATTERN
from reelfold.storage.scratch import Workspace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the `lang` labels and drop documents it cannot identify."""
    return LanguageModel.fit(docs).keep_identified(docs)


def remove_similar_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents that lose all their words."""
    deduped_df = LineSimilarityJoin().remove_later(docs, listed_as="_removed")
    is_unchanged = size("_removed") == 0
    if "n_chars" in docs.columns:
        length = when(is_unchanged, col("n_chars")).otherwise(F.length("text"))
        deduped_df = deduped_df.withColumn("n_chars", length)
    return deduped_df.filter(is_unchanged | col("text").rlike(WORD_PATTERN)).drop(
        "_removed"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (80% similarity on five-word shingles)."""
    return ShingleJoin(shingle_words=5, similarity=0.8).keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table."""
    return SpacedSeeds().keep_clean(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk: its token ids and position in a sequence of up to 2048 tokens."""
    encoder = Encoder(spark, resolve_tokenizer_path(PACKING_TOKENIZER))
    packed_df = packing.pack_pieces(packing.split_into_pieces(docs, encoder))
    return packed_df.withColumn("ids_crc32", crc32("ids"))


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_similar_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result for the next stage."""
    (_, first_stage), *remaining_stages = PIPELINE_STAGES
    with Workspace() as workspace:
        docs = workspace.store(first_stage(spark, read_corpus(spark, sf_dir), sf_dir))
        for _, stage in remaining_stages:
            docs = workspace.replace(docs, stage(spark, docs, sf_dir))
        return workspace.keep(docs)
