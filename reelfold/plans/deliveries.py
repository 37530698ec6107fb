"""Verify and extract landed delivery archives, then publish them as tables."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from reelfold.errors import MissingInput
from reelfold.operators import deliveries, delivery_gates
from reelfold.operators.deliveries import STANDARD_LAYOUT, Layout
from reelfold.operators.delivery_gates import DELIVERY_KEY
from reelfold.operators.joins import broadcast_if_small, lookup_join
from reelfold.operators.partitioning import estimate_task_count
from reelfold.operators.reshape import union_all
from reelfold.plans.serving import ServingArea
from reelfold.plans.transform import CORE_INPUTS, write_core_tables
from reelfold.schemas import CORE_SCHEMAS, LONG, TEXT, record
from reelfold.session import run_concurrently
from reelfold.sinks.parquet import replace_parquet
from reelfold.sinks.reports import read_report, write_dated_report
from reelfold.sources.archives import explode_block_lines
from reelfold.sources.tables import read_documents, read_raw, require_raw
from reelfold.storage.journal import Journal
from reelfold.storage.scratch import materialize

# Parse an archive member's first blocks without a shuffle; repartition the rest of a large member.
_LOCAL_BLOCKS = 16
_BLOCKS_PER_TASK = 256

_DELIVERY_SCHEMA = record(delivery_id=LONG)
_LINES_SCHEMA = record(delivery_id=LONG, member=TEXT, line_no=LONG, line=TEXT)


@dataclass(frozen=True)
class UnpackedDeliveries:
    """Verification results for all deliveries, and the text blocks of the accepted ones."""

    verified: DataFrame
    blocks: DataFrame
    layout: Layout

    def read(self, table: str) -> DataFrame:
        """Read a raw table across all accepted deliveries, with `delivery_id` as the first column."""
        return deliveries.read_table(self.blocks, table, self.layout)

    def read_core(self) -> dict[str, DataFrame]:
        return {table: self.read(table) for table in CORE_INPUTS}


class Landing:
    """A landing zone of delivery manifests and their files. Exposes only verified data."""

    def __init__(
        self,
        manifests: DataFrame,
        landed_files: DataFrame,
        layout: Layout = STANDARD_LAYOUT,
    ):
        self.spark = manifests.sparkSession
        self.announced = manifests
        self.landed_files = landed_files
        self.layout = layout

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, layout: Layout = STANDARD_LAYOUT
    ) -> "Landing":
        require_raw(spark, data_dir, ["deliveries", "landed_files"])
        inline_files = read_documents(spark, data_dir, "landed_files").filter(
            "content IS NOT NULL"
        )
        # Repartition path-only rows: they are so small that one scan task would get them all.
        file_refs = read_raw(spark, data_dir, "landed_files").filter("content IS NULL")
        repartitioned = file_refs.drop("content").repartition(
            spark.sparkContext.defaultParallelism
        )
        return cls(
            read_raw(spark, data_dir, "deliveries"),
            union_all([inline_files, repartitioned]),
            layout,
        )

    def verify(self) -> DataFrame:
        scanned = deliveries.scan_required_files(self.landed_files, self.layout)
        return deliveries.verify(self.announced, scanned, self.layout)

    def unpack(self, members: Iterable[str]) -> UnpackedDeliveries:
        """Verify all deliveries and extract the given archive members, reading each file once.

        Extracted text is staged alongside checksums computed from the same bytes, then filtered
        by the verification results. Whole files are never shuffled.
        """
        scanned = deliveries.scan_required_files(
            self.landed_files, self.layout, list(members)
        )
        staged = materialize(scanned, ["member"])
        verified = materialize(deliveries.verify(self.announced, staged, self.layout))
        accepted = verified.filter("status = 'ok'").selectExpr(
            "explode(file_paths) AS file_path"
        )
        rejected = (
            staged.filter("member IS NULL").select("file_path").subtract(accepted)
        )
        blocks = staged.filter("member IS NOT NULL")
        is_overflow = col("block_no") >= _LOCAL_BLOCKS
        rejected, overflow_count = run_concurrently(
            self.spark,
            partial(broadcast_if_small, rejected),
            blocks.filter(is_overflow).count,
        )
        blocks = blocks.join(rejected, "file_path", "left_anti").select(
            *DELIVERY_KEY, "member", "block_no", "first_line_no", "text"
        )
        if overflow_count:
            num_tasks = estimate_task_count(
                self.spark, overflow_count, _BLOCKS_PER_TASK
            )
            repartitioned = blocks.filter(is_overflow).repartition(
                num_tasks, *DELIVERY_KEY, "member", "block_no"
            )
            blocks = blocks.filter(~is_overflow).union(repartitioned)
        return UnpackedDeliveries(verified, blocks, self.layout)

    def unpack_tables(self, tables: Iterable[str] = CORE_INPUTS) -> UnpackedDeliveries:
        return self.unpack(map(self.layout.member, tables))


def extract_archives(landing: Landing, root: str) -> DataFrame:
    """Incrementally extract accepted deliveries to `root` and return all lines stored there.

    A run is committed only once its delivery list is in the journal, so partial output from an
    interrupted run is ignored and reprocessed. Committed deliveries are not verified again.
    """
    journal = Journal(landing.spark, root)
    entry = journal.latest()
    run_ids = entry.get("runs", [])

    def read_committed(dataset: str, schema: StructType) -> DataFrame:
        folders = [f"{journal.folder(run_id)}/{dataset}" for run_id in run_ids]
        return landing.spark.read.schema(schema).parquet(*folders)

    if run_ids:
        processed = broadcast_if_small(read_committed("deliveries", _DELIVERY_SCHEMA))
        manifests, landed_files = (
            df.join(processed, "delivery_id", "left_anti")
            for df in (landing.announced, landing.landed_files)
        )
        landing = Landing(manifests, landed_files, landing.layout)
    unpacked = landing.unpack(landing.layout.required_members)
    accepted = unpacked.verified.filter("status = 'ok'").select("delivery_id")
    if not run_ids or not accepted.isEmpty():
        run_id = journal.new_id()
        lines = explode_block_lines(unpacked.blocks)
        run_concurrently(
            landing.spark,
            partial(replace_parquet, lines, f"{journal.folder(run_id)}/lines"),
            partial(replace_parquet, accepted, f"{journal.folder(run_id)}/deliveries"),
        )
        run_ids = journal.append(entry, runs=[*run_ids, run_id])["runs"]
    return read_committed("lines", _LINES_SCHEMA)


def quality_gate(landing: Landing, report_path: str) -> DataFrame:
    """Write and return a report of each accepted delivery's counts and quality gate result."""
    unpacked = landing.unpack_tables()
    counts = delivery_gates.compute_delivery_counts(
        unpacked.verified, unpacked.read_core()
    )
    return write_dated_report(delivery_gates.quality_gate(counts), report_path)


def refresh_deliveries(landing: Landing, root: str) -> None:
    """Publish the core tables of all deliveries that pass every gate, replacing the last release.

    The release's `held_back` report lists each quarantined delivery and its first failed check.
    """
    journal = Journal(landing.spark, root)
    entry = journal.latest()
    release_id = journal.new_id()
    folder = journal.folder(release_id)
    unpacked = landing.unpack_tables()
    raw_tables = unpacked.read_core()
    counts = delivery_gates.compute_delivery_counts(unpacked.verified, raw_tables)
    gate_results = materialize(
        delivery_gates.evaluate_publish_gate(unpacked.verified, counts)
    )
    passed = gate_results.filter("status = 'ok'")
    accepted = {
        name: lookup_join(df, passed, DELIVERY_KEY, "left_semi")
        for name, df in raw_tables.items()
    }
    quarantined = gate_results.filter("status != 'ok'").withColumnRenamed(
        "status", "failed_check"
    )
    run_concurrently(
        landing.spark,
        partial(write_core_tables, accepted, folder, DELIVERY_KEY),
        partial(write_dated_report, quarantined, f"{folder}/held_back"),
    )
    journal.append(entry, release=release_id)


def get_release_folder(spark: SparkSession, root: str) -> str:
    """Return the folder of the current release published by `refresh_deliveries`."""
    journal = Journal(spark, root)
    entry = journal.latest()
    if "release" not in entry:
        raise MissingInput(f"no deliveries have been published to {root}")
    return journal.folder(entry["release"])


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read a core table across all published deliveries, with `delivery_id` as the first column."""
    schema = StructType([*_DELIVERY_SCHEMA, *CORE_SCHEMAS[table]])
    return spark.read.schema(schema).parquet(
        f"{get_release_folder(spark, root)}/{table}"
    )


def stage_delivery(serving_area: ServingArea, root: str, delivery_id: int) -> str:
    """Stage the core tables of one delivery that passed its gates, for `serving_area.publish`."""
    delivery_filter = col("delivery_id") == delivery_id
    tables = {
        name: read_published(serving_area.spark, root, name).filter(delivery_filter)
        for name in CORE_SCHEMAS
    }
    if tables["dim_movies"].isEmpty():
        raise MissingInput(
            f"delivery {delivery_id} is not in the current release of {root}"
        )
    return serving_area.stage(
        {name: df.drop("delivery_id") for name, df in tables.items()}
    )


def read_quarantined_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Read the deliveries excluded from the current release, each with its `failed_check`."""
    path = f"{get_release_folder(spark, root)}/held_back"
    return read_report(spark, path, "delivery_id bigint, failed_check string")
