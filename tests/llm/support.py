"""Helpers for building small test corpora. All words and texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.llm.brute_force import Texts
from tests.support import make_df, read_stored_rows

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "count size row position token tokens words line prefix score rank first group fold toxic "
    "start length ids hits repeats anchors wanted item_id n_equal n_words removed_lines suspect"
).split()

SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


def make_docs_df(spark: SparkSession, texts: Texts | list[tuple]) -> DataFrame:
    records = texts.items() if isinstance(texts, dict) else texts
    return make_df(spark, "doc_id long, text string", records).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {n: lit(n) for n in [*CONFLICTING_COLUMNS, "a.b"] if n not in df.columns}
    )


def make_dirty_docs_df(spark: SparkSession, texts: Texts) -> DataFrame:
    """Build a DataFrame from `texts`, adding duplicate rows, null IDs and conflicting columns."""
    first_id = next(doc_id for doc_id, text in texts.items() if text)
    dirty_rows = [
        (first_id, texts[first_id]),
        (first_id, None),
        (None, texts[first_id]),
        (None, None),
    ]
    return with_conflicting_columns(make_docs_df(spark, [*texts.items(), *dirty_rows]))


def read_stored_texts(data_dir: str) -> Texts:
    return {
        row["doc_id"]: row["text"] for row in read_stored_rows(data_dir, "documents")
    }


def generate_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{int(vocab_size * rng.random() ** 3)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = generate_words(
            rng, rng.randrange(2)
        )
    return words
