"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelfold.schemas import RAW_SCHEMAS


def make_timestamp(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 3, day, hour, tzinfo=UTC)


def make_arrow_table(schema: StructType, data: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in data]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, data: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from `data`. `schema` is a StructType, DDL string or raw table name."""
    if isinstance(schema, str):
        schema = RAW_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(schema, data), schema)


def write_raw(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all raw tables to `folder` as Parquet. Tables not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in RAW_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def arrow_to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order. Timestamps are returned in UTC."""
    selected_df = df.select(*columns) if columns else df
    return sorted(arrow_to_rows(selected_df.toArrow()), key=_sort_key)


def run_duckdb_sql(
    statement: str, data_dir: str, expected_columns: Sequence[str]
) -> list[tuple]:
    """Run DuckDB SQL over the raw tables and assert that it returns exactly `expected_columns`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in RAW_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(statement)
        assert list(result.columns) == list(expected_columns)
        return result.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match, ignoring order and allowing for floating-point rounding errors."""
    actual = rows(actual) if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(tuple, records), key=_sort_key) for records in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def get_final_plan(df: DataFrame) -> str:
    """Execute `df` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs


def _sort_key(row: tuple) -> tuple:
    def get_exact_key(value):
        if value is None or isinstance(value, float):
            return (value is not None, "")
        return (2, repr(value)) if isinstance(value, list | dict) else (3, value)

    rounded_floats = [
        round(v, 7) if v == v else math.inf for v in row if isinstance(v, float)
    ]
    return [get_exact_key(value) for value in row], rounded_floats
