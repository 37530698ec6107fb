"""Lossless CSV output: unordered part files for bulk loading and sorted, human-readable exports."""

import json
import logging
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from reelfold.errors import MissingInput
from reelfold.functions.times import UTC_TEXT_OPTIONS
from reelfold.operators.ordering import number_rows_by_chunk
from reelfold.storage import files
from reelfold.storage.journal import Journal

# RFC 4180 with LF line endings: quotes are escaped by doubling and backslashes are literal.
_DIALECT = {"escape": '"', "lineSep": "\n", "encoding": "UTF-8"}
_WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    **UTC_TEXT_OPTIONS,
}

# SQL type names for the loader, where they differ from Spark's own.
_LOADER_TYPES = {"string": "text", "int": "integer", "double": "double precision"}

COLUMNS_FILE = "_columns.json"

# Values may contain newlines, so part files aren't splittable and each is read by a single task.
PART_ROWS = 500_000

_log = logging.getLogger(__name__)


def write_bulk_csv(frame: DataFrame, folder: str) -> DataFrame:
    """Overwrite `folder` with headerless CSV files and a column manifest, and read the rows back.

    Nulls are unquoted empty fields; empty strings are quoted. Files have at most `PART_ROWS` rows.
    """
    writer = frame.write.mode("overwrite").option("maxRecordsPerFile", PART_ROWS)
    writer.options(**_DIALECT, **_WRITE_OPTIONS).csv(folder)
    columns = [
        {"name": name, "type": _LOADER_TYPES.get(dtype, dtype)}
        for name, dtype in frame.dtypes
    ]
    files.create_text_atomically(
        frame.sparkSession, f"{folder}/{COLUMNS_FILE}", json.dumps(columns, indent=1)
    )
    return _read_csv(frame.sparkSession, folder, frame.schema, header=False)


def write_ordered_csv(
    frame: DataFrame, root: str, columns: Sequence[str], order: Sequence[str]
) -> str:
    """Export `columns` sorted by `order` and return the folder that holds the files.

    Every file has the header, and file name order continues row order. The export becomes the
    current one of `root` only once it is complete.
    """
    journal = Journal(frame.sparkSession, root)
    previous_entry = journal.latest()
    export_id = journal.new_id()
    sorted_rows = frame.orderBy(*order).select(*columns)
    sorted_rows.write.options(header=True, **_DIALECT, **_WRITE_OPTIONS).csv(
        journal.folder(export_id)
    )
    journal.append(
        previous_entry, export=export_id, schema=sorted_rows.schema.jsonValue()
    )
    _log.info("the export is in %s", journal.folder(export_id))
    return journal.folder(export_id)


def read_ordered_csv(spark: SparkSession, root: str) -> DataFrame:
    """Read the current export in `root`, adding a sequential `record_no` across all its files."""
    journal = Journal(spark, root)
    entry = journal.latest()
    if "export" not in entry:
        raise MissingInput(f"no finished export in {root}")
    schema = StructType.fromJson(entry["schema"])
    rows = _read_csv(spark, journal.folder(entry["export"]), schema, header=True)
    numbered_rows = number_rows_by_chunk(rows, col("_metadata.file_name"), "record_no")
    return numbered_rows.select("record_no", *schema.names)


def _read_csv(
    spark: SparkSession, folder: str, schema: StructType, header: bool
) -> DataFrame:
    # Spark reads a quoted empty field as null when `nullValue` is the empty string. With a
    # sentinel that never occurs in the data, only unquoted empty fields are null.
    options = {
        "header": header,
        "multiLine": True,
        "nullValue": uuid4().hex,
        "mode": "FAILFAST",
    }
    # This option defaults to NUL, so a NUL character next to a quote would be dropped.
    options["charToEscapeQuoteEscaping"] = _DIALECT["escape"]
    return spark.read.schema(schema).options(**options, **_DIALECT).csv(folder)
