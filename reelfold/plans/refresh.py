"""End-to-end refresh from raw tables to published views, run in resumable stages."""

import logging
from itertools import chain, takewhile

from pyspark.sql import DataFrame, SparkSession

from reelfold.errors import MissingInput
from reelfold.operators import lookups, quality
from reelfold.plans import enrichment, transform
from reelfold.plans.serving import ServingArea, relation_sizes
from reelfold.schemas import CORE_SCHEMAS
from reelfold.sinks.parquet import read_tables
from reelfold.sinks.reports import write_dated_report
from reelfold.sources.tables import raw_path, read_raw, require_raw
from reelfold.storage import files
from reelfold.storage.journal import Journal

STAGES = (
    "transform",
    "check_transform",
    "publish_core",
    "reconcile",
    "import_enrichment",
    "publish_enrichment",
)

# Raw input tables per stage. The other stages consume the staged output of these two.
_STAGE_INPUTS = {
    "transform": transform.CORE_INPUTS,
    "import_enrichment": [source.snapshots for source in enrichment.SOURCES.values()],
}

_log = logging.getLogger(__name__)


class RefreshPipeline:
    """Refreshes the serving area `output_dir` from the raw tables in `data_dir`.

    Check results are written to `output_dir/reports`. With `strict`, a failed check also raises
    `CheckFailed` and blocks downstream stages until it passes. The expected totals are
    optional. If `sample_size` is set, metrics for that many movies are recomputed from the raw
    ratings before publishing. `in_time_order` is forwarded to `transform.write_fact`, and
    `batch_size` is the entity lookup batch size.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        *,
        strict: bool = True,
        expected_ratings: int | None = None,
        expected_movies: int | None = None,
        sample_size: int = 0,
        in_time_order: bool = False,
        batch_size: int = lookups.MAX_BATCH_SIZE,
    ):
        lookups.validate_batch_size(batch_size)
        self.spark = spark
        self.area = ServingArea(spark, output_dir)
        self._data_dir = data_dir
        self._report_dir = f"{output_dir}/reports"
        self._progress = _open_progress_journal(spark, output_dir)
        self._strict = strict
        self._expected_totals = (expected_ratings, expected_movies)
        self._sample_size = sample_size
        self._in_time_order = in_time_order
        self._batch_size = batch_size

    def run(self, until: str = STAGES[-1], restart: bool = False) -> list[str]:
        """Run the pending stages up to and including `until`, and return their names.

        An interrupted refresh resumes unless `restart` is set; a completed one reruns from the
        first stage. A stage counts as pending if its raw inputs have changed since it last ran.
        """
        self._require_inputs()
        progress = self._progress.latest()
        is_complete = len(progress.get("finished", {})) == len(STAGES)
        start_index = (
            0 if restart or is_complete else len(self._still_finished(progress))
        )
        stages = list(STAGES[start_index : _position(until) + 1])
        for stage in stages:
            self._run_stage(stage)
        return stages

    def run_stage(self, stage: str) -> None:
        """Run or rerun only `stage`, invalidating all downstream stages."""
        self._require_inputs()
        self._run_stage(stage)

    def relation_sizes(self) -> DataFrame:
        return relation_sizes(self.area.attach())

    def _require_inputs(self) -> None:
        require_raw(self.spark, self._data_dir, chain(*_STAGE_INPUTS.values()))
        enrichment.require_snapshots(self.spark, self._data_dir)

    def _fingerprints(self, stage: str) -> list[str]:
        paths = (
            raw_path(self._data_dir, name) for name in _STAGE_INPUTS.get(stage, ())
        )
        return [files.fingerprint(self.spark, path) for path in paths]

    def _still_finished(self, progress: dict) -> list[str]:
        finished = progress.get("finished", {})
        return list(
            takewhile(
                lambda stage: finished[stage] == self._fingerprints(stage), finished
            )
        )

    def _run_stage(self, stage: str) -> None:
        progress, upstream_stages = self._progress.latest(), STAGES[: _position(stage)]
        pending_stages = [
            name for name in upstream_stages if name not in progress.get("finished", {})
        ]
        if pending_stages:
            raise MissingInput(f"{stage} must wait for: {', '.join(pending_stages)}")
        _log.info("running stage %s", stage)
        finished = {name: progress["finished"][name] for name in upstream_stages}
        if stage in progress.get("finished", {}):
            # Clear the previous success first so that a failed rerun blocks downstream stages.
            progress = self._progress.append(progress, finished=finished)
        fingerprints = self._fingerprints(stage)
        stage_metadata = getattr(self, f"_{stage}")(progress) or {}
        self._progress.append(
            progress, finished=finished | {stage: fingerprints}, **stage_metadata
        )

    def _record(self, checks_df: DataFrame, name: str) -> None:
        report_df = write_dated_report(checks_df, f"{self._report_dir}/{name}")
        if self._strict:
            quality.assert_checks_passed(report_df, name)

    def _transform(self, progress: dict) -> dict:
        stage = self.area.new_stage()
        raw_tables = transform.read_core_inputs(self.spark, self._data_dir)
        transform.transform(
            raw_tables, self.area.folder(stage), self._data_dir, self._in_time_order
        )
        return {"core_stage": stage}

    def _quality_report(self, progress: dict) -> DataFrame:
        return transform.read_quality_report(
            self.spark, self.area.folder(progress["core_stage"])
        )

    def _check_transform(self, progress: dict) -> None:
        checks_df = quality.transform_checks(
            self._quality_report(progress), *self._expected_totals
        )
        self._record(checks_df, "transform_checks")
        if self._sample_size:
            staged_tables = read_tables(
                self.spark, self.area.folder(progress["core_stage"]), CORE_SCHEMAS
            )
            ratings_df = read_raw(self.spark, self._data_dir, "ratings")
            sample_checks_df = quality.check_sampled_aggregates(
                staged_tables["movie_metrics"], ratings_df, self._sample_size
            )
            self._record(sample_checks_df, "sampled_aggregates")

    def _publish_core(self, progress: dict) -> None:
        self.area.publish(progress["core_stage"])

    def _reconcile(self, progress: dict) -> None:
        checks_df = quality.reconcile(
            self._quality_report(progress), self.area.attach()
        )
        self._record(checks_df, "reconciliation")

    def _import_enrichment(self, progress: dict) -> dict:
        stage = self.area.new_stage()
        enrichment.import_sources(self.spark, self._data_dir, self.area.folder(stage))
        return {"enrichment_stage": stage}

    def _publish_enrichment(self, progress: dict) -> None:
        locations = progress["enrichment_stage"], self._data_dir, self._report_dir
        enrichment.publish_imports(
            self.area, *locations, self._batch_size, self._strict
        )


def find_unused_folders(spark: SparkSession, output_dir: str) -> list[str]:
    """Return the serving area directories that neither readers nor a resumed refresh need."""
    area = ServingArea(spark, output_dir)
    progress = _open_progress_journal(spark, output_dir).latest()
    referenced_stages = {progress.get("core_stage"), progress.get("enrichment_stage")}
    return [
        area.folder(stage)
        for stage in area.unserved_stages()
        if stage not in referenced_stages
    ]


def _open_progress_journal(spark: SparkSession, output_dir: str) -> Journal:
    return Journal(spark, f"{output_dir}/progress")


def _position(stage: str) -> int:
    if stage not in STAGES:
        raise ValueError(f"unknown stage {stage!r}; choose from {STAGES}")
    return STAGES.index(stage)
