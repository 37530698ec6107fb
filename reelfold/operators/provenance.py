"""Source file checksums that trace a refresh to its exact inputs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, octet_length, sha2

from reelfold.functions.times import utc_text
from reelfold.operators.reshape import union_labelled
from reelfold.schemas import LONG, TEXT, record
from reelfold.sources.payloads import decode_rows, digest_payload

# Maps each table of stored files to its (file name, content, save timestamp) columns.
FILE_COLUMNS = {
    "gross_pages": ("page_id", "html", "snapshot_at"),
    "entity_responses": ("file_name", "body", "snapshot_at"),
    "award_files": ("file_id", "content", "snapshot_at"),
    "landed_files": ("file_path", "content", "modified_at"),
}

_DIGEST_SCHEMA = record(size_bytes=LONG, sha256=TEXT)


def snapshot_digests(sources: Mapping[str, DataFrame], *extra_cols: str) -> DataFrame:
    """Return each stored file's size, SHA-256 and timestamp, plus its source's latest timestamp."""

    def build_manifest(source: str, files_df: DataFrame) -> DataFrame:
        name_col, content_col, saved_at_col = FILE_COLUMNS[source]
        return _with_digest(files_df, content_col).select(
            col(name_col).cast("string").alias("name"),
            *_DIGEST_SCHEMA.names,
            utc_text(saved_at_col).alias("saved_at"),
            files_df.agg(F.max(saved_at_col)).scalar().alias("source_snapshot_at"),
            *extra_cols,
        )

    return union_labelled(
        "source", {name: build_manifest(name, df) for name, df in sources.items()}
    )


def _with_digest(files_df: DataFrame, content_col: str) -> DataFrame:
    """Add `size_bytes` and `sha256`. Only files not stored inline are hashed in Python."""
    inline_digests = files_df.withColumns(
        {
            "size_bytes": octet_length(content_col).cast("bigint"),
            "sha256": sha2(content_col, 256),
        }
    )
    external_files = files_df.filter(isnull(content_col))
    if "file_path" not in files_df.columns or external_files.isEmpty():
        return inline_digests

    def hash_file(file_path: str) -> list[tuple]:
        return [digest_payload("sha256", file_path, None)]

    external_digests = decode_rows(
        external_files, hash_file, ["file_path"], files_df.columns, _DIGEST_SCHEMA
    )
    return inline_digests.filter(isnotnull(content_col)).unionByName(external_digests)
