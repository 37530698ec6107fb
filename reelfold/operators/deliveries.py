"""Validate and read deliveries: independent batches of source files that are processed together.

If a file landed more than once for a delivery, only its latest version is used.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    expr,
    forall,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_from_arrays,
    map_keys,
    map_values,
    max_by,
    posexplode,
    regexp_extract,
    rtrim,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    zeroifnull,
)

from reelfold.functions.text import first_matching_label
from reelfold.sources.archives import explode_block_lines, scan_files
from reelfold.sources.delimited import FILE_NAMES, build_header_line, parse_lines
from reelfold.sources.payloads import get_payload_sizes

# Expected prefix of a title file's header line.
TITLE_HEADER_PREFIX = "tconst\t"

_RECENCY_COLUMNS = ("modified_at", "file_path")
_FILE_VERSION_KEY = ("delivery_id", "file_name", *_RECENCY_COLUMNS)


@dataclass(frozen=True)
class Layout:
    """The name of a delivery's archive and the folder inside it that contains the CSV files."""

    archive: str = "catalog.zip"
    folder: str = "catalog"

    @property
    def checksum_file(self) -> str:
        return f"{self.archive}.md5"

    @property
    def required_files(self) -> dict[str, str]:
        """Required file names, keyed by role."""
        return {
            "archive": self.archive,
            "checksum": self.checksum_file,
            "scores": self.member("title_ratings"),
            "titles": self.member("title_basics"),
        }

    @property
    def required_members(self) -> list[str]:
        return [
            *map(self.member, ("ratings", "movies", "links")),
            f"{self.folder}/tags.csv",
        ]

    def member(self, table: str) -> str:
        """Return the name of the archive member or gzip file that contains the raw `table`."""
        name = FILE_NAMES[table]
        return name if name.endswith(".gz") else f"{self.folder}/{name}"

    def file_of(self, member: str) -> str:
        return member if member.endswith(".gz") else self.archive


STANDARD_LAYOUT = Layout()


def audit_archive_members(
    landed_files: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Return the `status` of every archive member, including required members that are missing."""
    archives = _get_latest_members(landed_files.filter(_file_name_in(layout.archive)))
    missing_entries = transform(
        _missing_members(col("members"), layout),
        lambda name: struct(name.alias("key"), lit(None).alias("value")),
    )
    entries = archives.select(
        "delivery_id",
        array_size(map_keys("members")).alias("held"),
        posexplode(
            concat(coalesce(map_entries("members"), array()), missing_entries)
        ).alias("index", "entry"),
    )
    failure_conditions = {
        "unreadable_archive": isnull("held"),
        "missing": col("index") >= col("held"),
        "damaged": isnull("entry.value"),
    }
    return entries.select(
        "delivery_id",
        col("entry.key").alias("member"),
        col("entry.key").isin(layout.required_members).alias("required"),
        first_matching_label(failure_conditions).alias("status"),
        "entry.value.size_bytes",
    )


def audit_headers(
    landed_files: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Check the `header` of every readable delimited source against the expected header.

    Fields are parsed by position, so columns reordered upstream would otherwise go undetected.
    """
    expected_headers = {
        layout.member(table): build_header_line(table) for table in FILE_NAMES
    }
    source_files = landed_files.filter(
        _file_name_in(*map(layout.file_of, expected_headers))
    )
    members = _get_latest_members(source_files, expected_headers).select(
        "delivery_id", explode("members")
    )
    headers = members.filter(
        col("key").isin(*expected_headers) & isnotnull("value")
    ).select(
        "delivery_id",
        col("key").alias("member"),
        rtrim("value.header", lit("\r\n")).alias("header"),
    )
    expected_header_map = map_from_arrays(
        lit(list(expected_headers)), lit(list(expected_headers.values()))
    )
    return headers.withColumn(
        "passed", col("header") == expected_header_map[col("member")]
    )


def find_missing_files(
    deliveries: DataFrame, landed_files: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Return the `delivery_id` and `file_name` of every required file that is missing or empty."""
    sizes = get_payload_sizes(
        landed_files.filter(_file_name_in(*layout.required_files.values())),
        _FILE_VERSION_KEY,
    )
    latest_files = _join_latest_files_by_role(
        deliveries, sizes, struct(*_RECENCY_COLUMNS, "file_bytes"), layout
    )
    return latest_files.select("delivery_id", explode("absent").alias("file_name"))


def scan_required_files(
    landed_files: DataFrame,
    layout: Layout = STANDARD_LAYOUT,
    members_to_extract: Collection[str] = (),
) -> DataFrame:
    """Run `scan_files` on the required files, collecting the metadata that `verify` needs.

    Each file is read in the task that scans its row.
    """
    expected_md5 = regexp_extract(
        col("content").cast("string"), r"\P{IsWhite_Space}+", 0
    )
    expected_md5 = when(
        _file_name_in(layout.checksum_file), translate(expected_md5, "ABCDEF", "abcdef")
    )
    file_names = layout.required_files.values()
    required_files = landed_files.filter(_file_name_in(*file_names)).withColumn(
        "stated_md5", expected_md5
    )
    return scan_files(
        required_files,
        [*_FILE_VERSION_KEY, "stated_md5"],
        members_to_extract,
        headed=file_names,
    )


def verify(
    deliveries: DataFrame, scanned_files: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Add each delivery's `status`, `missing_files`, checked `file_paths` and `unpacked_bytes`.

    Only the file metadata rows from `scan_required_files` are shuffled.
    """
    members = col("members")
    header = try_element_at(members, "file_name")["header"]
    file_metadata = struct(
        *_RECENCY_COLUMNS,
        "file_bytes",
        coalesce("stated_md5", "md5").alias("md5"),
        _sum_sizes(map_values(members)["size_bytes"]).alias("unpacked_bytes"),
        forall(map_values(members), isnotnull).eqNullSafe(True).alias("intact"),
        (F.size(_missing_members(members, layout)) == 0).alias("has_members"),
        header.startswith(TITLE_HEADER_PREFIX).eqNullSafe(True).alias("has_header"),
    )
    all_file_metadata = array(*layout.required_files)
    missing_file_count = F.size("absent")
    failure_conditions = {
        "missing_file": missing_file_count > 0,
        "bad_checksum": expr("archive.md5 != checksum.md5"),
        "damaged_archive": expr("NOT archive.intact"),
        "missing_member": expr("NOT archive.has_members"),
        "bad_header": expr("NOT (scores.has_header AND titles.has_header)"),
    }
    return _join_latest_files_by_role(
        deliveries, scanned_files.filter("member IS NULL"), file_metadata, layout
    ).select(
        *deliveries.columns,
        first_matching_label(failure_conditions).alias("status"),
        missing_file_count.alias("missing_files"),
        all_file_metadata["file_path"].alias("file_paths"),
        _sum_sizes(all_file_metadata["unpacked_bytes"]).alias("unpacked_bytes"),
    )


def read_table(
    blocks: DataFrame, table: str, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Parse the raw `table` from every extracted delivery, skipping headers and empty lines."""
    lines = explode_block_lines(blocks.filter(col("member") == layout.member(table)))
    records = lines.filter("line_no > 1 AND line != ''").select("delivery_id", "line")
    return parse_lines(records, table)


def _file_name_in(*names: str) -> Column:
    return col("file_name").isin(*names)


def _sum_sizes(sizes: Column) -> Column:
    """Sum the non-null sizes in an array, returning 0 if the array is null or has none."""
    non_null_sizes = array_compact(coalesce(sizes, array()))
    return aggregate(
        non_null_sizes, lit(0).cast("bigint"), lambda acc, size: acc + size
    )


def _missing_members(members: Column, layout: Layout) -> Column:
    member_names = coalesce(map_keys(members), array())
    return array_except(lit(layout.required_members), member_names)


def _get_latest_members(
    source_files: DataFrame, header_members: Collection[str] = ()
) -> DataFrame:
    file_versions = scan_files(
        source_files, _FILE_VERSION_KEY, headed=header_members
    ).groupBy("delivery_id", "file_name")
    return file_versions.agg(
        max_by("members", struct(*_RECENCY_COLUMNS)).alias("members")
    )


def _join_latest_files_by_role(
    deliveries: DataFrame,
    file_versions: DataFrame,
    file_metadata: Column,
    layout: Layout,
) -> DataFrame:
    """Add the latest `file_metadata` per role, and list missing or empty files in `absent`."""
    roles = layout.required_files.items()
    latest_by_role = (
        F.max(when(_file_name_in(name), file_metadata)).alias(role)
        for role, name in roles
    )
    joined = deliveries.join(
        file_versions.groupBy("delivery_id").agg(*latest_by_role), "delivery_id", "left"
    )
    missing_names = [
        when(zeroifnull(f"{role}.file_bytes") == 0, name) for role, name in roles
    ]
    return joined.withColumn("absent", array_compact(array(missing_names)))
