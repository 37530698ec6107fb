"""Read directories of downloaded files as raw tables, using modification time as snapshot time.

Spark doesn't list empty files, so they are treated as missing.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_valid_utf8, substring_index, xxhash64

from reelfold.functions.text import regexp_extract_or_null
from reelfold.operators.reshape import union_all
from reelfold.schemas import RAW_SCHEMAS
from reelfold.sources.delimited import TSV
from reelfold.storage import files

# Maximum size of a landed file whose content is stored inline in the table.
MAX_INLINE_BYTES = 4 * 1024 * 1024

# Metadata required to validate each award file.
AWARD_MANIFEST_SCHEMA = "file_id bigint, file_name string, source_url string, pinned_sha256 string, min_rows bigint"


def read_files(spark: SparkSession, source_dir: str, pattern: str = "*") -> DataFrame:
    """Read files recursively as `file_path`, `file_name`, `modified_at`, `length` and `content`."""
    files.require_paths(spark, {"folder": source_dir})
    reader = spark.read.format("binaryFile")
    reader = reader.options(recursiveFileLookup=True, pathGlobFilter=pattern)
    return reader.load(source_dir).select(
        col("path").alias("file_path"),
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").alias("modified_at"),
        "length",
        "content",
    )


def missing_files(expected: DataFrame, present: DataFrame) -> DataFrame:
    """Return the manifest rows (e.g. lookup batches) whose `file_name` is not in `present`."""
    return expected.join(present.select("file_name"), "file_name", "left_anti")


def landed_files(
    spark: SparkSession, landing_dir: str, inline_bytes: int = MAX_INLINE_BYTES
) -> DataFrame:
    """Read a landing zone that has one directory per delivery, named by its numeric ID.

    A multi-gigabyte archive won't fit in a column value, so data files larger than `inline_bytes`
    get a null `content`. Tasks stream them from `file_path` instead, with the same result.
    """
    delivery_id = regexp_extract_or_null("file_path", r"/([0-9]+)/[^/]+\z").try_cast(
        "bigint"
    )
    landed = read_files(spark, landing_dir).withColumn("delivery_id", delivery_id)
    landed = landed.filter("delivery_id IS NOT NULL")
    should_inline = (col("length") <= inline_bytes) | col("file_name").endswith(".md5")
    all_files = union_all(
        [landed.filter(should_inline), landed.filter(~should_inline).drop("content")]
    )
    return all_files.select(*RAW_SCHEMAS["landed_files"].names)


def title_rating_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recursively read later snapshots of the external ratings, one `.tsv.gz` file each."""
    files.require_paths(spark, {"folder": source_dir})
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.tsv.gz", **TSV
    )
    ratings = reader.csv(source_dir, RAW_SCHEMAS["title_ratings"], header=True)
    return ratings.withColumn("snapshot_at", col("_metadata.file_modification_time"))


def gross_pages(spark: SparkSession, source_dir: str, source_url: str) -> DataFrame:
    """Read saved `.html` pages. `page_id` is a hash of the path, so it is stable across runs."""
    pages = read_files(spark, source_dir, "*.html").withColumns(
        {
            "page_id": xxhash64("file_path"),
            "source_url": lit(source_url),
            "html": _decode_content(),
        }
    )
    return _to_raw_schema(pages, "gross_pages")


def entity_responses(
    spark: SparkSession, source_dir: str, source_url: str, batches: DataFrame
) -> DataFrame:
    """Read only the cached responses that match `batches`, the output of `build_lookup_batches`."""
    response_files = read_files(spark, source_dir, "*.json").join(batches, "file_name")
    responses = response_files.withColumns(
        {"source_url": lit(source_url), "body": _decode_content()}
    )
    return _to_raw_schema(responses, "entity_responses")


def award_files(spark: SparkSession, source_dir: str, manifest: DataFrame) -> DataFrame:
    """Read the downloaded files listed in `manifest`, which must match `AWARD_MANIFEST_SCHEMA`."""
    return _to_raw_schema(
        read_files(spark, source_dir).join(manifest, "file_name"), "award_files"
    )


def _decode_content() -> Column:
    return make_valid_utf8(col("content").cast("string"))


def _to_raw_schema(df: DataFrame, table: str) -> DataFrame:
    return df.withColumnRenamed("modified_at", "snapshot_at").select(
        *RAW_SCHEMAS[table].names
    )
