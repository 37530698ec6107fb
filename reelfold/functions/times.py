"""UTC date and timestamp expressions that don't depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    isnotnull,
    struct,
    timestamp_add,
    timestamp_seconds,
    to_csv,
    trunc,
    unix_micros,
    when,
    year,
)

from reelfold.functions import ColumnOrName

# Spark CSV and JSON options that format timestamps in UTC with microsecond precision.
UTC_TEXT_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}

_SECONDS_PER_DAY = 86_400
_MAX_EPOCH_SECONDS = (2**63 - 1) // 1_000_000


def _null_if_out_of_range(seconds: Column) -> Column:
    return when(seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), seconds)


def instant(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; null if out of range."""
    return timestamp_seconds(_null_if_out_of_range(seconds))


def utc_date(seconds: Column) -> Column:
    return date_from_unix_date(floor(_null_if_out_of_range(seconds) / _SECONDS_PER_DAY))


def utc_year(seconds: Column) -> Column:
    return year(utc_date(seconds))


def utc_month(seconds: Column) -> Column:
    """Truncate epoch seconds to the first day of the month in UTC."""
    return trunc(utc_date(seconds), "month")


def utc_clock(moment: ColumnOrName) -> Column:
    """Convert a timestamp to TIMESTAMP_NTZ in UTC for display in dashboards."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(moment), epoch)


def utc_text(moment: ColumnOrName) -> Column:
    """An instant in the form 2024-04-01T06:00:00.000000+00:00."""
    return when(isnotnull(moment), to_csv(struct(moment), UTC_TEXT_OPTIONS))
