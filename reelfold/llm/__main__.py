"""Run one corpus query over a data folder and save its rows as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelfold.llm import queries
from reelfold.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    functions = inspect.getmembers(queries, inspect.isfunction)
    registry = {
        n: f for n, f in functions if f.__module__ == queries.__name__ and n[0] != "_"
    }
    parser = argparse.ArgumentParser(prog="python -m reelfold.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in registry.items():
        add_arg = subparsers.add_parser(
            name, help=query.__doc__.replace("%", "%%")
        ).add_argument
        add_arg("--data-dir", required=True, help="folder that holds documents.parquet")
        add_arg("--save", required=True, help="new Parquet folder for the result")
        add_arg("--master", help="Spark master; by default that of spark-submit")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    registry[args.query](spark, args.data_dir).write.parquet(args.save)


if __name__ == "__main__":
    main()
