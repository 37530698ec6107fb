"""Parse downloaded award files into nomination records.

Each file is repaired, parsed and validated within a single row, so these steps need no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    forall,
    get,
    inline,
    isnotnull,
    lit,
    sha2,
    size,
    struct,
    transform,
    when,
)

from reelfold.functions.encoding import has_bom, repaired_text, count_invalid_utf8_bytes
from reelfold.functions.numbers import lenient_integer
from reelfold.functions.text import blank_to_null, first_matching_label
from reelfold.sources.delimited import split_fields, split_records

# Expected header of an award file, and the inclusive range of valid ceremony years.
AWARD_FIELDS = ["id", "year", "category", "film", "nominee", "won"]
CEREMONY_YEAR_RANGE = (1929, 2024)


def repair_award_files(award_files: DataFrame) -> DataFrame:
    """Repair each file's encoding and return its text, BOM flag and repaired byte count."""
    content = col("content")
    return award_files.select(
        "file_id",
        repaired_text(content).alias("repaired_text"),
        has_bom(content).alias("had_bom"),
        count_invalid_utf8_bytes(content).alias("repaired_bytes"),
    )


def parse_files(
    award_files: DataFrame, years: tuple[int, int] = CEREMONY_YEAR_RANGE
) -> DataFrame:
    """Return one row per file with its typed `awards` and its first failed check as `status`."""

    def is_valid_award(award: Column) -> Column:
        return (
            isnotnull(award["award_id"])
            & award["ceremony_year"].between(*years).eqNullSafe(True)
            & isnotnull(award["category"])
            & isnotnull(award["won"])
        )

    with_records = award_files.withColumn(
        "records", split_records(repaired_text(col("content")))
    )
    data_records = F.slice("records", 2, size("records"))
    fields = transform(data_records, split_fields)
    parsed = with_records.withColumn("awards", transform(fields, _parse_award))
    record_count = size("awards").cast("bigint")
    failure_conditions = {
        "bad_checksum": ~sha2("content", 256).eqNullSafe(col("pinned_sha256")),
        "bad_header": ~split_fields(get("records", 0)).eqNullSafe(lit(AWARD_FIELDS)),
        "bad_value": ~forall("awards", is_valid_award),
        "too_few_rows": record_count < col("min_rows"),
        "duplicate_id": size(array_distinct("awards.award_id")) < record_count,
    }
    return parsed.select(
        "file_id",
        "source_url",
        "snapshot_at",
        "awards",
        record_count.alias("record_count"),
        first_matching_label(failure_conditions).alias("status"),
    )


def file_audit(parsed: DataFrame) -> DataFrame:
    return parsed.select("file_id", "status", "record_count")


def award_records(parsed: DataFrame) -> DataFrame:
    """Return one row per nomination in each valid file, with its source URL and snapshot time."""
    valid_awards = when(col("status") == "ok", col("awards"))
    return parsed.select(
        "file_id",
        inline(valid_awards),
        "source_url",
        col("snapshot_at").alias("snapshot_at_utc"),
    )


def award_counts(records: DataFrame) -> DataFrame:
    """Count nominations and wins per ceremony and exact film title.

    The minimum source URL and the earliest snapshot time are kept as provenance.
    """
    titled_records = records.filter("film_title IS NOT NULL")
    return titled_records.groupBy("ceremony_year", "film_title").agg(
        count("*").alias("nomination_count"),
        count_if("won").alias("win_count"),
        *(F.min(column).alias(column) for column in ("source_url", "snapshot_at_utc")),
    )


def _parse_award(values: Column) -> Column:
    fields = {name: get(values, position) for position, name in enumerate(AWARD_FIELDS)}
    won = fields["won"]
    return struct(
        lenient_integer(fields["id"], "bigint").alias("award_id"),
        lenient_integer(fields["year"]).alias("ceremony_year"),
        blank_to_null(fields["category"]).alias("category"),
        blank_to_null(fields["film"]).alias("film_title"),
        blank_to_null(fields["nominee"]).alias("nominee"),
        when(won.isin("0", "1"), won == "1").alias("won"),
    )
