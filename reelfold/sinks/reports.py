"""Read and write reports as folders of JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.types import StructType

from reelfold.functions.times import UTC_TEXT_OPTIONS, utc_text


def write_report(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite the report at `path`, writing null fields explicitly, and read it back."""
    writer = frame.write.mode("overwrite").options(
        ignoreNullFields=False, **UTC_TEXT_OPTIONS
    )
    writer.json(path)
    return read_report(frame.sparkSession, path, frame.schema)


def write_dated_report(frame: DataFrame, path: str, **labels) -> DataFrame:
    """Write `frame` with a creation timestamp and literal `labels`; return its original columns."""
    label_columns = {name: lit(value) for name, value in labels.items()}
    report = frame.withColumns(
        {"created_at_utc": utc_text(current_timestamp()), **label_columns}
    )
    return write_report(report, path).select(*frame.columns)


def read_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return (
        spark.read.schema(schema)
        .options(mode="FAILFAST", **UTC_TEXT_OPTIONS)
        .json(path)
    )
