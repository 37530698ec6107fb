"""Read, audit, import and export snapshots of HTML pages, lookup responses and award files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelfold.operators import awards, charts, entities, lookups, provenance, quality
from reelfold.operators.reshape import union_all
from reelfold.plans import enrichment, exports
from reelfold.plans.mart import Mart
from reelfold.session import run_concurrently
from reelfold.sinks.reports import write_dated_report, write_report
from reelfold.storage.scratch import materialize, resolve_output_folder


def html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cell text from every row of each saved page's box office chart."""
    return charts.extract_chart_cells(Mart(spark, data_dir).documents("gross_pages"))


def audit_gross_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each saved page has a chart with no missing ranks."""
    return charts.page_audit(Mart(spark, data_dir).parsed_pages)


def scrape_box_office(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the ranked films from valid pages; report rejected pages."""
    return _import_source(spark, data_dir, "box_office", output_dir)


def export_box_office_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the charts as CSV in page order, and return the numbered records."""
    root = resolve_output_folder(spark, output_dir, "box_office_export")
    return exports.export_box_office(Mart(spark, data_dir).parsed_pages, root)


def repair_award_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each award file, handling mixed UTF-8 and Windows-1252 encodings."""
    return awards.repair_award_files(Mart(spark, data_dir).documents("award_files"))


def audit_award_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each award file's checksum, header, values, size and IDs."""
    return awards.file_audit(Mart(spark, data_dir).parsed_award_files)


def import_awards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the nominations from valid award files; report rejected files."""
    return _import_source(spark, data_dir, "awards", output_dir)


def flatten_bindings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the cached response bindings into title, entity and country, without validation."""
    return entities.extract_all_bindings(Mart(spark, data_dir).parsed_responses)


def audit_entity_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each cached response can be parsed and contains only requested IDs."""
    return entities.response_audit(Mart(spark, data_dir).parsed_responses)


def import_entities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each title's entities and their countries; report rejected responses."""
    return _import_source(spark, data_dir, "entities", output_dir)


def export_entities_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int = lookups.MAX_BATCH_SIZE,
    strict: bool = False,
) -> DataFrame:
    """Export titles, entities and countries as CSV in key order, and return the numbered records.

    The lookup completeness check is written to `lookup_check`. If `strict`, an incomplete lookup
    raises `CheckFailed` and leaves the previous export in place.
    """
    mart = Mart(spark, data_dir)
    root = resolve_output_folder(spark, output_dir, "entity_export")
    check = write_dated_report(
        mart.lookup_completeness(batch_size), f"{root}/lookup_check"
    )
    if strict:
        quality.assert_checks_passed(check, "entity lookup check")
    return exports.export_entities(mart.entity_countries, root)


def resume_entity_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int = lookups.MAX_BATCH_SIZE,
    limit: int | None = None,
) -> DataFrame:
    """Summarize the lookup batches and write the IDs still to be fetched to `pending_batches`."""
    mart = Mart(spark, data_dir)
    batches = lookups.build_lookup_batches(
        lookups.get_lookup_ids(mart.movies(), limit), batch_size
    )
    batches = materialize(
        lookups.with_fetch_status(batches, mart.raw("entity_responses"))
    )
    folder = resolve_output_folder(spark, output_dir, "entity_lookup")
    write_report(
        batches.filter("status = 'pending'").drop("status"), f"{folder}/pending_batches"
    )
    return lookups.summarize_batches(batches)


def lookup_completeness_gate(
    spark: SparkSession,
    data_dir: str,
    batch_size: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Check that every planned lookup batch has an accepted response (default sizes: 200 and 25).

    If `strict`, an incomplete lookup raises `CheckFailed`.
    """
    mart = Mart(spark, data_dir)
    batch_sizes = (200, 25) if batch_size is None else (batch_size,)
    checks = union_all(
        run_concurrently(
            spark, *(partial(mart.lookup_completeness, n) for n in batch_sizes)
        )
    )
    if strict:
        quality.assert_checks_passed(checks, "entity lookup check")
    return checks


def entity_lookup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog titles with no entity, and whether retrying the lookup could resolve them."""
    mart = Mart(spark, data_dir)
    return lookups.find_unresolved_ids(
        lookups.get_lookup_ids(mart.movies()), mart.parsed_responses
    )


def snapshot_digests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the size, checksum and timestamp of every stored source file."""
    mart = Mart(spark, data_dir)
    raw_tables = {name: mart.raw(name) for name in provenance.FILE_COLUMNS}
    digests = provenance.snapshot_digests(raw_tables)
    return write_report(
        digests,
        f"{resolve_output_folder(spark, output_dir, 'digests')}/snapshot_digests",
    )


def _import_source(
    spark: SparkSession, data_dir: str, source: str, output_dir: str | None
) -> DataFrame:
    folder = resolve_output_folder(spark, output_dir, source)
    return enrichment.import_source(spark, data_dir, source, folder)
