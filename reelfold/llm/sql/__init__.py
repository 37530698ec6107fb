"""Reference DuckDB SQL for the deduplication queries, used by the tests to check their results."""

from pathlib import Path

from reelfold.queries import sql

QUERY_NAMES = ("exact_dedup", "line_dedup", "near_duplicate_groups", "passage_dedup")


def statement(name: str) -> str:
    return sql.statement(name, Path(__file__).parent)
