"""Verify, read and publish the deliveries in `deliveries` and `landed_files`."""

from pyspark.sql import DataFrame, SparkSession

from reelfold.operators import deliveries as operators
from reelfold.operators.reshape import union_labelled
from reelfold.plans import deliveries as jobs
from reelfold.plans.deliveries import Landing
from reelfold.sources.tables import read_documents, read_raw
from reelfold.storage.scratch import resolve_output_folder


def verify_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each delivery's files are all present, intact and in the expected format."""
    verification_df = Landing.from_tables(spark, data_dir).verify()
    return verification_df.select("delivery_id", "status", "missing_files")


def audit_archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the valid, corrupt and missing members of each landed archive."""
    return operators.audit_archive_members(
        read_documents(spark, data_dir, "landed_files")
    )


def audit_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each delivered CSV and TSV file has its columns in the expected order."""
    return operators.audit_headers(read_documents(spark, data_dir, "landed_files"))


def missing_delivery_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the required files that are missing or empty and need to be redelivered."""
    return operators.find_missing_files(
        read_raw(spark, data_dir, "deliveries"),
        read_raw(spark, data_dir, "landed_files"),
    )


def extract_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the CSV lines of all verified archives, skipping completed deliveries."""
    root = resolve_output_folder(spark, output_dir, "extracted")
    return jobs.extract_archives(Landing.from_tables(spark, data_dir), root)


def read_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ratings from all verified deliveries. Malformed lines become rows with nulls."""
    return (
        Landing.from_tables(spark, data_dir).unpack_tables(["ratings"]).read("ratings")
    )


def read_catalog_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read movies and links from all verified deliveries, labelled by archive `member`."""
    return _read_labelled_union(
        Landing.from_tables(spark, data_dir), "member", "movies", "links"
    )


def read_titles_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read external titles and scores from all verified deliveries, labelled by `file_name`."""
    landing = Landing.from_tables(spark, data_dir)
    return _read_labelled_union(landing, "file_name", "title_basics", "title_ratings")


def quality_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a reconciliation of each verified delivery's counts and declared totals."""
    folder = resolve_output_folder(spark, output_dir, "quality_gate")
    return jobs.quality_gate(
        Landing.from_tables(spark, data_dir), f"{folder}/delivery_reports"
    )


def delivery_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the deliveries that pass all quality checks and return their movie metrics."""
    root = resolve_output_folder(spark, output_dir, "deliveries")
    jobs.refresh_deliveries(Landing.from_tables(spark, data_dir), root)
    return jobs.read_published(spark, root, "movie_metrics")


def _read_labelled_union(
    landing: Landing, label_column: str, *tables: str
) -> DataFrame:
    unpacked = landing.unpack_tables(tables)
    union_df = union_labelled(
        label_column, {landing.layout.member(t): unpacked.read(t) for t in tables}
    )
    return union_df.select("delivery_id", *union_df.drop("delivery_id").columns)
