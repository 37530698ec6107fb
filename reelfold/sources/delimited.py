"""Read delimited data with explicit schemas, from files or from a string column."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    explode,
    explode_outer,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from reelfold.functions import ColumnOrName
from reelfold.functions.numbers import plain_decimal, plain_integer
from reelfold.operators.joins import lookup_join
from reelfold.operators.ordering import number_rows_by_chunk, with_row_number
from reelfold.operators.reshape import union_all
from reelfold.schemas import DOUBLE, LONG, RAW_SCHEMAS, TEXT
from reelfold.session import run_concurrently
from reelfold.storage import files
from reelfold.storage.scratch import materialize

NULL_MARKER = r"\N"

# Source dialects: CSV escapes quotes by doubling them, and TSV has no quoting.
CSV = {"sep": ",", "escape": '"', "nullValue": NULL_MARKER}
TSV = {"sep": "\t", "quote": "", "nullValue": NULL_MARKER}

# Source file name for each raw table.
FILE_NAMES = {
    "ratings": "ratings.csv",
    "movies": "movies.csv",
    "links": "links.csv",
    "title_basics": "title.basics.tsv.gz",
    "title_ratings": "title.ratings.tsv.gz",
}

# Header columns of each file, as spelled in the upstream datasets.
HEADERS = {
    "ratings": ("userId", "movieId", "rating", "timestamp"),
    "movies": ("movieId", "title", "genres"),
    "links": ("movieId", "imdbId", "tmdbId"),
    "title_basics": (
        "tconst",
        "titleType",
        "primaryTitle",
        "originalTitle",
        "isAdult",
        "startYear",
        "endYear",
        "runtimeMinutes",
        "genres",
    ),
    "title_ratings": ("tconst", "averageRating", "numVotes"),
}

_FIELD_PARSERS = {
    LONG: plain_integer,
    DOUBLE: plain_decimal,
    TEXT: lambda text: when(~text.isin("", NULL_MARKER), text),
}

# A CSV record ends at the first unquoted LF or CRLF. Quoting can only begin at the start of a field.
_INSIDE_QUOTES = '(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = f"{_FIELD}(?:,{_FIELD})*+"
_QUOTED_PARTS = rf'(?s)\A"({_INSIDE_QUOTES})"?(.*)'
_ENDS_INSIDE_QUOTES = rf'\A(?:{_FIELD},)*+"{_INSIDE_QUOTES}\z'

# In a well-formed record, quotes enclose entire fields and embedded quotes are doubled.
_WELL_FORMED_FIELD = rf'(?:"{_INSIDE_QUOTES}"|[^",\n]*+)'
_WELL_FORMED_RECORD = rf"{_WELL_FORMED_FIELD}(?:,{_WELL_FORMED_FIELD})*+(?![^\n])"
_STARTS_WITH_ID = r'\A"?-?[0-9]++"?,'


def get_dialect(table: str) -> dict[str, str]:
    return CSV if FILE_NAMES[table].endswith(".csv") else TSV


def build_header_line(table: str) -> str:
    return get_dialect(table)["sep"].join(HEADERS[table])


def read_source_files(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Read the five raw tables in `source_dir`, each from a file or a directory of part files.

    Columns are matched by position and unparseable fields become null. Raises `MissingInput`
    if any file is missing.
    """
    paths = {table: f"{source_dir}/{name}" for table, name in FILE_NAMES.items()}
    files.require_paths(spark, paths)
    readers = (
        partial(read_source_file, spark, path, table) for table, path in paths.items()
    )
    return dict(zip(paths, run_concurrently(spark, *readers)))


def read_source_file(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one row per non-empty line after the header. Quoted CSV strings may span lines."""
    if get_dialect(table) is CSV and any(
        field.dataType == TEXT for field in RAW_SCHEMAS[table]
    ):
        return parse_lines(_read_records(spark, path, len(RAW_SCHEMAS[table])), table)
    return (
        spark.read.schema(RAW_SCHEMAS[table])
        .options(header=True, **get_dialect(table))
        .csv(path)
    )


def read_titles_by_id(
    spark: SparkSession, path: str, title_ids: DataFrame
) -> DataFrame:
    """Read the rows of a `title_basics` file whose `tconst` is in `title_ids`.

    Gzip is not splittable, so a single task reads the file. Filtering on each line's leading ID
    is several times faster than parsing every line when few titles are requested.
    """
    lines = spark.read.text(path).toDF("line")
    join_condition = substring_index("line", TSV["sep"], 1) == col("tconst")
    matched_lines = lines.join(
        title_ids.select("tconst").distinct(), join_condition, "left_semi"
    )
    return parse_lines(matched_lines, "title_basics")


def parse_lines(lines: DataFrame, table: str) -> DataFrame:
    """Replace the `line` column with the parsed columns of the raw table `table`.

    Every line produces a row. A missing, empty or mistyped field becomes null without affecting
    the other fields.
    """
    line = col("line")
    fields = (
        split_fields(line) if get_dialect(table) is CSV else split(line, TSV["sep"])
    )
    columns = (
        _FIELD_PARSERS[field.dataType](get("fields", position)).alias(field.name)
        for position, field in enumerate(RAW_SCHEMAS[table])
    )
    # The generator blocks predicate pushdown, which would make later filters re-split each line.
    split_lines = lines.withColumn("fields", explode_outer(array(fields)))
    return split_lines.select("*", *columns).drop("line", "fields")


def split_fields(record: Column) -> Column:
    """Split a CSV record into an array of string fields.

    `from_csv` is unsafe for untrusted input: its parser is reused across rows, and certain
    characters cause one row's values to leak into the next.
    """

    def unquote(field: Column) -> Column:
        quoted_text, suffix = (
            regexp_extract(field, _QUOTED_PARTS, group) for group in (1, 2)
        )
        unquoted = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), unquoted).otherwise(field)

    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    has_quotes = record.contains('"')
    return when(has_quotes, transform(raw_fields, unquote)).otherwise(
        split(record, ",")
    )


def split_records(text: ColumnOrName) -> Column:
    """Split CSV text into its non-empty records, preserving order and quoted line breaks."""
    return array_remove(regexp_extract_all(text, lit(_RECORD), 0), "")


def _read_records(spark: SparkSession, path: str, num_fields: int) -> DataFrame:
    """Read CSV records into a `line` column, regardless of input split boundaries.

    A quoted field may span lines if the resulting record is well-formed; its line breaks are
    normalized to LF. A line that is itself a record is never treated as a continuation, so an
    unclosed quote corrupts only its own record.
    """
    lines = spark.read.text(path).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "value AS line",
    )
    lines = number_rows_by_chunk(lines, col("split"), "line_no", ["file"]).filter(
        "line_no > 1"
    )
    line = col("line")
    has_open_quote = line.contains('"') & line.rlike(_ENDS_INSIDE_QUOTES)
    if not lines.filter(has_open_quote).isEmpty():
        is_complete = line.rlike(
            rf"\A{_WELL_FORMED_FIELD}(?:,{_WELL_FORMED_FIELD}){{{num_fields - 1},}}\z"
        )
        lines = _merge_multiline_records(
            lines,
            line.rlike(_STARTS_WITH_ID) & (has_open_quote | is_complete),
            has_open_quote,
        )
    return lines.filter("line != ''").select("line")


def _merge_multiline_records(
    lines: DataFrame, starts_record: Column, has_open_quote: Column
) -> DataFrame:
    """Merge each line that ends inside quotes with its continuation lines, if well-formed.

    Candidate continuation lines extend to the start of the next record.
    """
    line_keys = ["file", "line_no"]
    candidates = with_row_number(lines.filter(~starts_record), line_keys, "position")
    candidates = candidates.withColumn("run", col("line_no") - col("position"))
    runs = candidates.groupBy("file", "run").agg(
        (F.min("line_no") - 1).alias("line_no")
    )
    start_lines = lines.filter(has_open_quote).join(runs, line_keys)
    continuations = lookup_join(
        candidates, start_lines.select("file", "run"), ["file", "run"], "left_semi"
    )
    fragments = materialize(union_all([start_lines, continuations]))
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))["line"]
    merged = fragments.groupBy("file", "run").agg(
        array_join(sorted_lines, "\n").alias("text")
    )
    records = regexp_extract_all("text", lit(rf"\A{_WELL_FORMED_RECORD}|[^\n]+"), 0)
    standalone_lines = lines.join(fragments, line_keys, "left_anti").select("line")
    return standalone_lines.union(merged.select(explode(records)))
