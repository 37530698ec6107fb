"""Ingest downloaded files into the raw Parquet tables that all other jobs read."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelfold.errors import MissingInput
from reelfold.operators import lookups, quality
from reelfold.plans.mart import Mart
from reelfold.schemas import RAW_SCHEMAS
from reelfold.session import run_concurrently
from reelfold.sinks.parquet import replace_parquet
from reelfold.sinks.reports import read_report
from reelfold.sources import folders
from reelfold.sources.delimited import read_source_files
from reelfold.sources.tables import raw_path
from reelfold.storage import files

_MAX_NAMES_SHOWN = 10


def collect_catalog(spark: SparkSession, folder: str, data_dir: str) -> None:
    """Ingest the five CSV and gzip TSV sources. Gzip isn't splittable, so convert it once."""
    tables = read_source_files(spark, folder)
    run_concurrently(
        spark,
        *(partial(_write_raw_table, df, data_dir, name) for name, df in tables.items()),
    )


def collect_landed_files(spark: SparkSession, folder: str, data_dir: str) -> None:
    _write_raw_table(folders.landed_files(spark, folder), data_dir, "landed_files")


def collect_deliveries(spark: SparkSession, folder: str, data_dir: str) -> None:
    """Ingest the senders' delivery manifests: JSON Lines with the raw `deliveries` schema."""
    files.require_paths(spark, {"announcements": folder})
    manifests = spark.read.options(mode="FAILFAST", timeZone="UTC").json(
        folder, RAW_SCHEMAS["deliveries"]
    )
    key_checks = quality.check_keys(manifests, ["delivery_id"], manifests.columns)
    quality.assert_checks_passed(key_checks, "announcement check")
    _write_raw_table(manifests, data_dir, "deliveries")


def collect_score_updates(spark: SparkSession, folder: str, data_dir: str) -> None:
    _write_raw_table(
        folders.title_rating_updates(spark, folder), data_dir, "title_rating_updates"
    )


def collect_pages(
    spark: SparkSession, folder: str, data_dir: str, source_url: str
) -> None:
    _write_raw_table(
        folders.gross_pages(spark, folder, source_url), data_dir, "gross_pages"
    )


def collect_responses(
    spark: SparkSession,
    folder: str,
    data_dir: str,
    source_url: str,
    batch_size: int = lookups.MAX_BATCH_SIZE,
    complete: bool = True,
) -> None:
    """Ingest lookup responses for the catalog in `data_dir`. If `complete`, require one per batch."""
    batches = lookups.build_lookup_batches(
        lookups.get_lookup_ids(Mart(spark, data_dir).movies()), batch_size
    )
    if complete:
        _require_files(batches, folder)
    responses = folders.entity_responses(spark, folder, source_url, batches)
    _write_raw_table(responses, data_dir, "entity_responses")


def collect_awards(
    spark: SparkSession, folder: str, data_dir: str, manifest_path: str
) -> None:
    """Ingest the award files listed in a JSON Lines manifest. Raise if any are missing."""
    manifest = read_report(spark, manifest_path, folders.AWARD_MANIFEST_SCHEMA)
    _require_files(manifest, folder)
    _write_raw_table(
        folders.award_files(spark, folder, manifest), data_dir, "award_files"
    )


def _require_files(expected: DataFrame, folder: str) -> None:
    missing = folders.missing_files(
        expected, folders.read_files(expected.sparkSession, folder)
    )
    names = [
        row.file_name for row in missing.select("file_name").take(_MAX_NAMES_SHOWN)
    ]
    if names:
        raise MissingInput(
            f"{missing.count()} files are missing in {folder}, such as {names}"
        )


def _write_raw_table(rows: DataFrame, data_dir: str, table: str) -> None:
    replace_parquet(rows, raw_path(data_dir, table))
