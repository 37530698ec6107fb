"""Run the jobs and queries of reelfold from a shell or a scheduler."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelfold import queries
from reelfold.errors import CheckFailed, MissingInput
from reelfold.operators.deliveries import STANDARD_LAYOUT, Layout
from reelfold.operators.lookups import MAX_BATCH_SIZE, validate_batch_size
from reelfold.operators.measures import MEASURES
from reelfold.plans import collect, deliveries, enrichment, exports, transform
from reelfold.plans.dashboard import PAGES, Dashboard
from reelfold.plans.increments import RatingSummary
from reelfold.plans.mart import Mart
from reelfold.plans.refresh import STAGES, RefreshPipeline, find_unused_folders
from reelfold.plans.serving import ServingArea, relation_sizes
from reelfold.schemas import CORE_SCHEMAS, RAW_SCHEMAS
from reelfold.session import build_session
from reelfold.storage import files
from reelfold.streaming.entities import EntityImport
from reelfold.streaming.ratings import (
    FactIngest,
    GenreMonths,
    LatestRatings,
    MovieStats,
)

_SIMPLE_COLLECTORS = {
    "catalog": collect.collect_catalog,
    "score_updates": collect.collect_score_updates,
    "deliveries": collect.collect_deliveries,
    "landed_files": collect.collect_landed_files,
}
_QUERY_OPTIONS = ("output_dir", "batch_size", "strict", "in_time_order")
_STREAMS = {
    "fact": FactIngest,
    "latest_ratings": LatestRatings,
    "entities": EntityImport,
}
_CATALOG_STREAMS = {"movie_stats": MovieStats, "genre_months": GenreMonths}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of the modules in `reelfold.queries`, by name."""
    found = {}
    for info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if not info.ispkg:
            functions = inspect.getmembers(
                importlib.import_module(info.name), inspect.isfunction
            )
            found |= {
                n: f for n, f in functions if f.__module__ == info.name and n[0] != "_"
            }
    return found


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns 1 if an input is missing or a quality gate fails."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:26} {inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelfold").setLevel(logging.INFO)
    try:
        result = args.run(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
    except (MissingInput, CheckFailed) as refusal:
        print(f"reelfold: {refusal}", file=sys.stderr)
        return 1
    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(args.rows, truncate=60)
    return 0


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the ready-made queries over the raw tables."""
    query = discover_queries()[args.name]
    options = {
        name: getattr(args, name) for name in _QUERY_OPTIONS if getattr(args, name)
    }
    for name in options.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"reelfold: {args.name} takes no --{name.replace('_', '-')}")
    return query(spark, args.data_dir, **options)


def _collect(spark: SparkSession, args: Namespace) -> None:
    """Turn a folder of downloaded files into raw Parquet tables."""
    paths = (spark, args.input_dir, args.data_dir)
    if args.source in _SIMPLE_COLLECTORS:
        _SIMPLE_COLLECTORS[args.source](*paths)
    elif args.source == "pages":
        collect.collect_pages(*paths, _needed(args, "source_url"))
    elif args.source == "responses":
        url = _needed(args, "source_url")
        collect.collect_responses(
            *paths, url, args.batch_size, complete=not args.partial
        )
    else:
        collect.collect_awards(*paths, _needed(args, "manifest"))


def _transform(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the four core tables and a quality report from CSV and gzip TSV files."""
    return transform.transform_files(
        spark, args.input_dir, args.output_dir, args.in_time_order
    )


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check the output of `transform`, or one of `deliveries`, and switch readers over to it."""
    area = ServingArea(spark, args.serving_dir)
    if args.delivery is None:
        stage = area.stage_copy(args.input_dir)
    else:
        stage = deliveries.stage_delivery(area, args.input_dir, args.delivery)
    return relation_sizes(area.publish(stage))


def _expose(spark: SparkSession, args: Namespace) -> None:
    """Keep the published tables and views in a catalog database, for SQL clients."""
    ServingArea(spark, args.serving_dir).expose(args.database)


def _enrich(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import box office, entities and awards, and publish them beside the core tables."""
    area = ServingArea(spark, args.serving_dir)
    work_dir = f"{args.serving_dir}/reports"
    rows = enrichment.refresh_enrichment(
        area,
        args.data_dir,
        work_dir,
        args.step,
        args.batch_size,
        strict=not args.lenient,
    )
    if args.step in enrichment.SOURCES and rows.isEmpty():
        raise CheckFailed(
            f"{args.step} gave no rows; the refused snapshots are in {work_dir}"
        )
    return rows


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run or resume the whole refresh, or run one of its stages."""
    refresh = RefreshPipeline(
        spark,
        args.data_dir,
        args.serving_dir,
        strict=not args.lenient,
        expected_ratings=args.expected_ratings,
        expected_movies=args.expected_movies,
        sample_size=args.sample_size,
        in_time_order=args.in_time_order,
        batch_size=args.batch_size,
    )
    if args.stage:
        refresh.run_stage(args.stage)
    else:
        refresh.run(args.until, args.start_over)
    return refresh.relation_sizes() if refresh.area.tables() else None


def _deliveries(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the deliveries that pass every gate, and show those that were held back."""
    layout = Layout(args.archive_name, args.archive_folder)
    landing = deliveries.Landing.from_tables(spark, args.data_dir, layout)
    deliveries.refresh_deliveries(landing, args.output_dir)
    return deliveries.read_quarantined_deliveries(spark, args.output_dir)


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL over the published tables and views."""
    if not ServingArea(spark, args.serving_dir).attach():
        raise MissingInput(f"nothing has been published to {args.serving_dir}")
    return spark.sql(args.statement)


def _dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate all dashboard pages, or one view's measures under any grouping and filter."""
    dashboard = Dashboard(ServingArea(spark, args.serving_dir).attach())
    if args.view:
        return dashboard.evaluate(args.view, args.by, args.where)
    if args.panel:
        page, name = args.panel.split("/")
        return dashboard.panel(PAGES[page][name], args.years)
    return dashboard.all_values(args.years)


def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the published core tables as CSV for a database's bulk loader."""
    area = ServingArea(spark, args.serving_dir)
    return exports.export_for_bulk_load(
        {name: area.table(name) for name in CORE_SCHEMAS}, args.output_dir
    )


def _unused(spark: SparkSession, args: Namespace) -> None:
    """Print the folders of replaced releases and stopped runs. Nothing is removed."""
    for folder in find_unused_folders(spark, args.serving_dir):
        print(folder)


def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a Parquet table of new ratings into a stored summary, once per input path."""
    summary = RatingSummary(spark, args.output_dir)
    path = files.qualify_path(spark, args.input_dir)
    files.require_paths(spark, {"increment": path})
    summary.merge(spark.read.schema(RAW_SCHEMAS["ratings"]).parquet(path), path)
    return summary.read()


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fold newly landed Parquet files into a stored table: what is there now, or continuously."""
    if args.job in _STREAMS:
        job = _STREAMS[args.job](spark, args.output_dir)
    else:
        catalog = Mart(spark, _needed(args, "data_dir")).catalog
        job = _CATALOG_STREAMS[args.job](spark, args.output_dir, catalog)
    if not args.every:
        files.require_paths(spark, {"landed files": args.input_dir})
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.start(args.input_dir, args.max_files, **trigger).awaitTermination()
    return job.read()


def _needed(args: Namespace, name: str) -> str:
    if getattr(args, name) is None:
        raise SystemExit(f"reelfold: this needs --{name.replace('_', '-')}")
    return getattr(args, name)


def _batch_size(text: str) -> int:
    validate_batch_size(int(text))
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelfold", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser("list", help="Name and describe the ready-made queries.")
    folders = {
        "--data-dir": "folder of the raw Parquet tables",
        "--serving-dir": "folder of the published tables",
        "--input-dir": "folder to read",
        "--output-dir": "folder to write",
    }

    def command(run: Callable, *required: str) -> Callable:
        sub = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for flag in required:
            sub.add_argument(flag, required=True, help=folders[flag])
        sub.add_argument(
            "--master", help="Spark master; by default that of spark-submit"
        )
        sub.add_argument(
            "--rows", type=int, default=20, help="how many result rows to show"
        )
        sub.add_argument("--save", help="new Parquet folder for all result rows")
        return sub.add_argument

    batch_size = {
        "type": _batch_size,
        "help": f"ids per lookup request, 1 to {MAX_BATCH_SIZE}",
    }
    in_time_order = {
        "action": "store_true",
        "help": "the ratings need not be gathered by year",
    }
    lenient = {"action": "store_true", "help": "record failed checks and go on"}

    option = command(_query, "--data-dir")
    option(
        "name", choices=discover_queries(), metavar="NAME", help="see `reelfold list`"
    )
    option("--output-dir", help="where the query keeps what it stores")
    option("--batch-size", **batch_size)
    option("--strict", action="store_true", help="fail if the query's check does")
    option("--in-time-order", **in_time_order)

    option = command(_collect, "--input-dir", "--data-dir")
    option("source", choices=[*_SIMPLE_COLLECTORS, "pages", "responses", "awards"])
    option("--source-url", help="where the pages or responses came from")
    option("--manifest", help="JSON lines that name and pin the award files")
    option("--batch-size", **batch_size, default=MAX_BATCH_SIZE)
    option("--partial", action="store_true", help="accept an unfinished lookup")

    option = command(_transform, "--input-dir", "--output-dir")
    option("--in-time-order", **in_time_order)

    option = command(_publish, "--input-dir", "--serving-dir")
    option(
        "--delivery",
        type=int,
        help="take this delivery from the output of `deliveries`",
    )

    option = command(_expose, "--serving-dir")
    option("database", help="the database that is to hold the views")

    option = command(_enrich, "--data-dir", "--serving-dir")
    option("--step", choices=[*enrichment.SOURCES, "publish", "all"], default="all")
    option("--lenient", **lenient)
    option("--batch-size", **batch_size, default=MAX_BATCH_SIZE)

    option = command(_refresh, "--data-dir", "--serving-dir")
    option("--stage", choices=STAGES, help="run only this stage")
    option("--until", choices=STAGES, default=STAGES[-1], help="stop after this stage")
    option("--start-over", action="store_true", help="don't resume a stopped refresh")
    option("--lenient", **lenient)
    option("--batch-size", **batch_size, default=MAX_BATCH_SIZE)
    option("--expected-ratings", type=int, help="how many raw ratings there must be")
    option("--expected-movies", type=int, help="how many movies there must be")
    option(
        "--sample-size",
        type=int,
        default=0,
        help="movies to recompute before publishing",
    )
    option("--in-time-order", **in_time_order)

    option = command(_deliveries, "--data-dir", "--output-dir")
    option("--archive-name", default=STANDARD_LAYOUT.archive)
    option(
        "--archive-folder",
        default=STANDARD_LAYOUT.folder,
        help="folder inside the archive",
    )

    command(_sql, "--serving-dir")("statement")

    option = command(_dashboard, "--serving-dir")
    option(
        "--years",
        type=int,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="the pages' year slicer",
    )
    panels = [f"{page}/{name}" for page in PAGES for name in PAGES[page]]
    option("--panel", choices=panels, help="show only this panel, in its own order")
    option("--view", choices=MEASURES, help="evaluate only this view's measures")
    option("--by", nargs="*", default=[], help="grouping columns for --view")
    option("--where", help="SQL condition for --view")

    command(_export, "--serving-dir", "--output-dir")
    command(_unused, "--serving-dir")
    command(_merge, "--input-dir", "--output-dir")

    option = command(_stream, "--input-dir", "--output-dir")
    option("job", choices=[*_STREAMS, *_CATALOG_STREAMS])
    option("--data-dir", help="raw tables with the catalog, for the jobs that need one")
    option(
        "--every", help='keep running with this trigger interval, such as "1 minute"'
    )
    option("--max-files", type=int, help="the most files in one batch")
    return parser
