"""Test the write-audit-publish workflow and the staged refresh pipeline built on it."""

import shutil
from pathlib import Path

import pytest

from reelfold.errors import CheckFailed, MissingInput
from reelfold.plans import enrichment, transform
from reelfold.plans.refresh import STAGES, RefreshPipeline, find_unused_folders
from reelfold.plans.serving import CORE_VIEWS, ENRICHMENT_VIEWS, ServingArea
from reelfold.queries import publishing, snapshots
from reelfold.schemas import CORE_SCHEMAS, PUBLISHED_SCHEMAS
from reelfold.sinks.delimited import read_ordered_csv
from tests import samples
from tests.support import make_df, rows, write_raw


def stage_core(area: ServingArea, data_dir: str) -> str:
    raw = transform.read_core_inputs(area.spark, data_dir)
    stage = area.new_stage()
    transform.write_core_tables(raw, area.folder(stage))
    return stage


def variant(base_dir: Path, **overrides) -> str:
    return write_raw(base_dir / "variant", **samples.make_clean_tables() | overrides)


@pytest.fixture
def area(spark, clean_dir, tmp_path):
    serving_area = ServingArea(spark, str(tmp_path / "it's served"))
    serving_area.publish(stage_core(serving_area, clean_dir))
    return serving_area


def test_attach_registers_core_tables_and_views_with_statistics(spark, area):
    assert area.attach().keys() == {*CORE_SCHEMAS, *CORE_VIEWS}
    assert rows(spark.sql("SELECT * FROM catalog_overview")) == [(3, 2, 3, 2, 3000)]
    assert not any(spark.catalog.tableExists(view) for view in ENRICHMENT_VIEWS)
    stage = Path(area.table("dim_movies").inputFiles()[0]).parents[1].name
    metadata = dict(
        row[:2] for row in rows(spark.sql(f"DESCRIBE EXTENDED fact_ratings_{stage}"))
    )
    assert metadata["Statistics"].endswith("3 rows")


def test_readers_see_previous_release_until_publish_succeeds(spark, area, tmp_path):
    def get_published_rating_counts():
        area.attach()
        return (
            spark.table("fact_ratings").count(),
            spark.table("catalog_overview").first()[2],
        )

    updated_dir = variant(tmp_path, ratings=[(1, 1, 4.0, 9)])
    pinned_df = area.table("fact_ratings")
    with pytest.raises(MissingInput, match="fact_ratings.*genre_metrics"):
        area.publish(area.new_stage())

    invalid_stage = stage_core(area, updated_dir)
    duplicate_df = make_df(spark, CORE_SCHEMAS["dim_movies"], [(1, *[None] * 9)])
    duplicate_df.write.mode("append").parquet(
        f"{area.folder(invalid_stage)}/dim_movies"
    )
    with pytest.raises(CheckFailed, match="dim_movies"):
        area.publish(invalid_stage)
    valid_stage = stage_core(area, updated_dir)
    assert get_published_rating_counts() == (3, 3)

    for _ in range(2):
        area.publish(valid_stage)
        assert get_published_rating_counts() == (1, 1)
    assert pinned_df.count() == 3


@pytest.mark.parametrize("movie_id", [1, None])
def test_rejected_stage_is_not_analyzed_or_registered(spark, area, clean_dir, movie_id):
    invalid_stage = stage_core(area, clean_dir)
    # Append a synthetic row with a duplicate or null primary key.
    invalid_df = make_df(spark, CORE_SCHEMAS["dim_movies"], [(movie_id, *[None] * 9)])
    invalid_df.write.mode("append").parquet(f"{area.folder(invalid_stage)}/dim_movies")
    with pytest.raises(CheckFailed, match="dim_movies"):
        area.publish(invalid_stage)
    assert not any(
        spark.catalog.tableExists(f"{name}_{invalid_stage}") for name in CORE_SCHEMAS
    )
    assert area.table("dim_movies").count() == 3


def test_exposed_database_serves_latest_release_to_other_sessions(
    spark, area, clean_dir, tmp_path
):
    with pytest.raises(MissingInput):
        ServingArea(spark, str(tmp_path / "unused")).expose("films")
    area.expose("films")
    client = spark.newSession()
    assert rows(client.table("films.catalog_overview")) == [(3, 2, 3, 2, 3000)]

    area.publish(stage_core(area, variant(tmp_path, ratings=[(1, 1, 4.0, 9)])))
    enrichment.refresh_enrichment(area, clean_dir, str(tmp_path / "work"))
    assert client.table("films.fact_ratings").count() == 1
    relations = area.attach()
    assert len(relations) == 16
    for name, published_df in relations.items():
        assert rows(client.table(f"films.{name}")) == rows(published_df)


def test_enrichment_runs_in_steps_and_persists_across_publishes(
    spark, area, clean_dir, tmp_path
):
    work_dir = str(tmp_path / "work")
    fact_files = area.table("fact_ratings").inputFiles()
    with pytest.raises(MissingInput, match="gross_films"):
        enrichment.refresh_enrichment(area, clean_dir, work_dir, "publish")
    for step in enrichment.SOURCES:
        enrichment.refresh_enrichment(area, clean_dir, work_dir, step)
    report = enrichment.refresh_enrichment(
        area, clean_dir, work_dir, "publish", batch_size=50
    )
    assert rows(report) == [(2, 1, 1, 2, 1, 1, 50.0, 1, 1, 1, True)]
    assert sorted(area.table("fact_ratings").inputFiles()) == sorted(fact_files)
    summary = spark.read.json(f"{work_dir}/enrichment_report/summary").first()
    assert summary.batch_size == 50 and summary.created_at_utc.endswith("+00:00")
    snapshots_df = spark.read.json(f"{work_dir}/enrichment_report/snapshots")
    digests = dict(rows(snapshots_df, "source_url", "sha256"))
    assert (
        digests["https://awards.example/1"]
        == samples.make_clean_tables()["award_files"][0][3]
    )

    unmatched_awards = [
        samples.make_award_file(1, b"1,2000,Picture,Unheard Of,Ann,1\n")
    ]
    unmatched_dir = variant(
        tmp_path, award_files=unmatched_awards, ratings=[(1, 1, 1.0, 9)]
    )
    assert (
        not enrichment.refresh_enrichment(area, unmatched_dir, work_dir)
        .first()
        .published
    )
    area.publish(stage_core(area, unmatched_dir))
    published_rows = rows(
        spark.table("award_films"), "film_title", "movielens_average_rating"
    )
    assert published_rows == [("Tide", 1.0)]


def test_incomplete_lookup_blocks_publish_and_export_only_in_strict_mode(
    spark, area, clean_dir, tmp_path
):
    def publish(strict):
        return enrichment.refresh_enrichment(
            area, clean_dir, str(tmp_path), "all", 1, strict
        )

    with pytest.raises(CheckFailed, match="'pending_batches': 2"):
        publish(strict=True)
    assert area.tables().keys() == CORE_SCHEMAS.keys()
    assert publish(strict=False).first().published
    summary = spark.read.json(f"{tmp_path}/enrichment_report/summary").first()
    assert (
        summary.planned_batches,
        summary.pending_batches,
        summary.lookup_complete,
    ) == (2, 2, False)

    root = str(tmp_path / "export")
    exported_rows = rows(
        snapshots.export_entities_csv(spark, clean_dir, root, strict=True)
    )
    with pytest.raises(CheckFailed, match="lookup"):
        no_responses_dir = variant(tmp_path, entity_responses=[])
        snapshots.export_entities_csv(spark, no_responses_dir, root, strict=True)
    assert rows(read_ordered_csv(spark, root)) == exported_rows


def test_refresh_fails_before_writing_when_source_has_no_snapshots(spark, tmp_path):
    output_dir = tmp_path / "served"
    with pytest.raises(MissingInput, match="ratings.*award_files"):
        RefreshPipeline(spark, str(tmp_path / "nowhere"), str(output_dir)).run()
    with pytest.raises(MissingInput, match="gross_pages"):
        RefreshPipeline(spark, variant(tmp_path, gross_pages=[]), str(output_dir)).run()
    assert not output_dir.exists()


def test_refresh_resumes_partial_run_and_restarts_after_completion(
    spark, clean_dir, tmp_path
):
    def make_pipeline():
        return RefreshPipeline(
            spark, clean_dir, str(tmp_path), expected_ratings=3, expected_movies=3
        )

    assert make_pipeline().run(until="publish_core") == list(STAGES[:3])
    assert make_pipeline().run() == list(STAGES[3:])
    sizes = rows(make_pipeline().relation_sizes())
    assert {size[0] for size in sizes} == {
        *PUBLISHED_SCHEMAS,
        *CORE_VIEWS,
        *ENRICHMENT_VIEWS,
    }
    first_run_dirs = sorted(map(str, (tmp_path / "data").iterdir()))
    assert make_pipeline().run(until="transform") == ["transform"]
    assert find_unused_folders(spark, str(tmp_path)) == []
    assert make_pipeline().run() == list(STAGES[1:])
    assert find_unused_folders(spark, str(tmp_path)) == first_run_dirs
    assert rows(make_pipeline().relation_sizes()) == sizes


def test_rejected_ratings_block_downstream_stages_in_strict_mode(spark, tmp_path):
    data_dir = variant(tmp_path, ratings=[(1, 1, 4.0, 9), (1, 1, 7.5, 9)])
    pipeline = RefreshPipeline(
        spark, data_dir, str(tmp_path / "served"), expected_movies=4
    )
    with pytest.raises(CheckFailed, match="invalid_ratings.*movie_total"):
        pipeline.run()
    with pytest.raises(MissingInput, match="check_transform"):
        pipeline.run_stage("publish_core")
    assert pipeline.area.tables() == {}


def test_refresh_reruns_from_stage_with_changed_input(spark, tmp_path):
    data_dir = variant(tmp_path, ratings=[(1, 1, 7.5, 9)])
    pipeline = RefreshPipeline(spark, data_dir, str(tmp_path / "served"))
    with pytest.raises(CheckFailed, match="invalid_ratings"):
        pipeline.run()
    variant(tmp_path)
    assert pipeline.run(until="import_enrichment") == list(STAGES[:5])
    new_pages_dir = write_raw(tmp_path / "other", gross_pages=[samples.page(1, "")])
    shutil.copy(f"{new_pages_dir}/gross_pages.parquet", data_dir)
    assert pipeline.run(until="import_enrichment") == ["import_enrichment"]


def test_sampled_mean_mismatch_blocks_publish_despite_earlier_pass(spark, tmp_path):
    data_dir = variant(tmp_path, ratings=[(1, 1, 4.0, 9)])
    pipeline = RefreshPipeline(spark, data_dir, str(tmp_path / "served"), sample_size=5)
    pipeline.run(until="check_transform")
    variant(tmp_path, ratings=[(1, 1, 3.0, 9)])
    with pytest.raises(CheckFailed, match="sampled_aggregates"):
        pipeline.run_stage("check_transform")
    with pytest.raises(MissingInput, match="check_transform"):
        pipeline.run_stage("publish_core")


def test_orphaned_ratings_fail_reconciliation(spark, tmp_path):
    data_dir = variant(tmp_path, ratings=[(1, 1, 4.0, 9), (1, 99, 4.0, 9)])
    pipeline = RefreshPipeline(spark, data_dir, str(tmp_path / "served"))
    with pytest.raises(CheckFailed, match="overview_total"):
        pipeline.run()
    assert pipeline.area.tables().keys() == CORE_SCHEMAS.keys()
    report = spark.read.json(str(tmp_path / "served/reports/reconciliation"))
    assert rows(report.filter("NOT passed"), "observed", "expected") == [(1, 2)]


def test_reports_use_existing_serving_area_without_republishing(
    spark, clean_dir, tmp_path
):
    root = str(tmp_path / "served")
    updated_dir = variant(tmp_path, ratings=[(1, 1, 4.0, 9)])
    publishing.reconcile_published(spark, clean_dir, root, strict=True)
    with pytest.raises(CheckFailed, match="'fact_rows', 'observed': 3, 'expected': 1"):
        publishing.reconcile_published(spark, updated_dir, root, strict=True)
    metrics = publishing.dashboard_refresh(spark, updated_dir, root)
    total = metrics.filter(
        "page = 'overview' AND panel = 'totals' AND measure = 'rating_total'"
    )
    assert rows(total, "whole_value") == [(3,)]
