"""Publish, reconcile and export the serving tables. `output_dir` is the serving area."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelfold.operators import quality
from reelfold.plans import enrichment, exports, transform
from reelfold.plans.dashboard import Dashboard
from reelfold.plans.refresh import RefreshPipeline
from reelfold.plans.serving import ServingArea
from reelfold.schemas import PUBLISHED_SCHEMAS
from reelfold.session import run_concurrently
from reelfold.sources.tables import read_raw, require_raw
from reelfold.storage.scratch import resolve_output_folder


def full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a full refresh and return the size of each published table and view.

    The first run publishes the core tables, and a second run resumes from that checkpoint.
    Failed quality checks are recorded but don't abort the refresh.
    """
    root = resolve_output_folder(spark, output_dir, "refresh")
    RefreshPipeline(spark, data_dir, root, strict=False).run(until="publish_core")
    resumed_pipeline = RefreshPipeline(spark, data_dir, root, strict=False)
    resumed_pipeline.run()
    return resumed_pipeline.relation_sizes()


def publish_serving_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the four core tables and their views, and return the published `movies_view`."""
    _publish_core(
        ServingArea(spark, resolve_output_folder(spark, output_dir, "serving")),
        data_dir,
    )
    return spark.table("movies_view")


def reconcile_published(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Reconcile the counts of the published core tables against the inputs and the views.

    Publishes the core tables first if the serving area is empty. If `strict`, a mismatch
    raises `CheckFailed`.
    """
    area = ServingArea(spark, resolve_output_folder(spark, output_dir, "serving"))
    published = area.attach() or _publish_core(area, data_dir)
    ratings, movies = (
        read_raw(spark, data_dir, name) for name in ("ratings", "movies")
    )
    checks = quality.reconcile(
        quality.compute_expected_counts(ratings, movies), published
    )
    if strict:
        quality.assert_checks_passed(checks, "reconciliation")
    return checks


def publish_enrichment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish box office, entities and awards if all match the catalog; return the report.

    Publishes the core tables first if they are missing from the serving area.
    """
    root = resolve_output_folder(spark, output_dir, "serving")
    area = ServingArea(spark, root)
    if "movie_metrics" in area.tables():
        return enrichment.refresh_enrichment(area, data_dir, f"{root}/reports")
    return _publish_all_tables(area, data_dir, f"{root}/reports")


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: tuple[int, int] | None = None,
) -> DataFrame:
    """Import the dashboard's views and return all metrics on its six pages.

    Publishes any missing serving tables first.
    """
    root = resolve_output_folder(spark, output_dir, "serving")
    area = ServingArea(spark, root)
    if area.tables().keys() != PUBLISHED_SCHEMAS.keys():
        publish_enrichment(spark, data_dir, root)
    return Dashboard(area.attach()).imported(f"{root}/dashboard").all_values(years)


def bulk_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the four core tables as CSV for database bulk loading; return export statistics."""
    folder = resolve_output_folder(spark, output_dir, "bulk_export")
    tables = transform.plan_core_tables(transform.read_core_inputs(spark, data_dir))
    return exports.export_for_bulk_load(tables, folder)


def _publish_core(area: ServingArea, data_dir: str) -> dict[str, DataFrame]:
    raw_tables = transform.read_core_inputs(area.spark, data_dir)
    stage = area.new_stage()
    transform.write_core_tables(raw_tables, area.folder(stage))
    return area.publish(stage)


def _publish_all_tables(area: ServingArea, data_dir: str, report_dir: str) -> DataFrame:
    require_raw(area.spark, data_dir, transform.CORE_INPUTS)
    enrichment.require_snapshots(area.spark, data_dir)
    stage = area.new_stage()
    run_concurrently(
        area.spark,
        partial(_publish_core, area, data_dir),
        partial(enrichment.import_sources, area.spark, data_dir, area.folder(stage)),
    )
    return enrichment.publish_imports(area, stage, data_dir, report_dir)
