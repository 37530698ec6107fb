"""Read ZIP and gzip files from a table with the columns `file_name`, `file_path` and `content`.

Python only hashes and decompresses. Validation, line splitting and parsing run in Spark.
"""

import gzip
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Collection, Generator, Iterator, Sequence
from functools import partial
from itertools import chain
from typing import IO

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, split
from pyspark.sql.types import MapType, StructType

from reelfold.schemas import LONG, TEXT, record
from reelfold.sources.payloads import (
    decode_rows,
    digest_payload,
    digest_stream,
    open_payload,
)

BLOCK_BYTES = 256 * 1024

# Exceptions the standard library raises for truncated, corrupt, encrypted or unsupported files.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_FILE_COLUMNS = ("file_name", "file_path", "content")
_LISTING_SCHEMA = record(
    file_bytes=LONG,
    md5=TEXT,
    members=MapType(TEXT, record(size_bytes=LONG, header=TEXT)),
)
_BLOCK_SCHEMA = record(member=TEXT, block_no=LONG, first_line_no=LONG, text=TEXT)


def scan_files(
    archives: DataFrame,
    passthrough_columns: Sequence[str],
    wanted: Collection[str] = (),
    headed: Collection[str] = (),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Hash and decompress each file in one scan, returning block rows and listing rows.

    All rows start with `passthrough_columns`. Block rows hold complete lines from the `wanted`
    members, with `member`, `block_no`, `first_line_no` and `text`. Validate a file's listing row
    before using its blocks.

    The listing row has a null `member`, plus `file_bytes`, `md5` and `members`. `members` maps each
    name to its uncompressed `size_bytes` and, for names in `headed`, its `header` line. Corrupt
    members map to null. A gzip file has one member, named after the file. `members` itself is null
    if the archive can't be opened or was modified while being read.
    """
    scan = partial(_scan, frozenset(wanted), frozenset(headed), block_bytes)
    output_schema = StructType([*_BLOCK_SCHEMA, *_LISTING_SCHEMA])
    return decode_rows(
        archives,
        scan,
        _FILE_COLUMNS,
        passthrough_columns,
        output_schema,
        rows_per_batch=64,
    )


def explode_block_lines(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per `line`, with a 1-based `line_no` within each member."""
    lines = blocks.select(
        "*", posexplode(split("text", r"\n")).alias("line_no", "line")
    )
    numbered_lines = lines.withColumn("line_no", col("first_line_no") + col("line_no"))
    return numbered_lines.drop("block_no", "first_line_no", "text")


def _get_member_openers(
    file_name: str, payload: IO[bytes]
) -> list[tuple[str, Callable[[], IO[bytes]]]]:
    if file_name.endswith(".gz"):
        return [(file_name, partial(gzip.open, payload))]
    archive = zipfile.ZipFile(payload)
    return [
        (entry.filename, partial(archive.open, entry)) for entry in archive.infolist()
    ]


def _scan(
    wanted: Collection[str],
    headed: Collection[str],
    block_bytes: int,
    file_name: str,
    file_path: str,
    content: bytes | None,
) -> Iterator[dict]:
    with open_payload(file_path, content) as payload:
        size, md5 = digest_stream("md5", payload)
        payload.seek(0)
        try:
            openers, members = _get_member_openers(file_name, payload), {}
        except _CORRUPT_ARCHIVE_ERRORS:
            openers, members = [], None
        # For duplicate names, use the last entry. If any is corrupt, the member is marked corrupt.
        last_openers = dict(openers)
        for name, open_member in openers:
            if members.get(name, ()) is None:
                continue
            output_name = (
                name if name in wanted and open_member is last_openers[name] else None
            )
            try:
                members[name] = yield from _unpack_member(
                    open_member, output_name, name in headed, block_bytes
                )
            except _CORRUPT_ARCHIVE_ERRORS:
                members[name] = None
    if (
        content is None
        and wanted
        and digest_payload("md5", file_path, None) != (size, md5)
    ):
        members = None
    yield {"file_bytes": size, "md5": md5, "members": members}


def _unpack_member(
    open_member: Callable[[], IO[bytes]],
    name: str | None,
    has_header: bool,
    block_bytes: int,
) -> Generator[dict, None, tuple[int, str | None]]:
    """Yield a member's blocks if `name` is set; return its uncompressed size and header."""
    with open_member() as stream:
        first_line = stream.readline() if has_header else b""
        header = first_line.decode("utf-8", "replace") if has_header else None
        chunks = iter(partial(stream.read, block_bytes), b"")
        if name is None:
            return len(first_line) + sum(map(len, chunks)), header
        size, line_no, first_chunk = 0, 1, first_line + next(chunks, b"")
        for block_no, chunk in enumerate(filter(None, chain([first_chunk], chunks))):
            block = chunk + stream.readline()
            text = (
                block.replace(b"\r\n", b"\n")
                .removesuffix(b"\n")
                .decode("utf-8", "replace")
            )
            yield {
                "member": name,
                "block_no": block_no,
                "first_line_no": line_no,
                "text": text,
            }
            size, line_no = size + len(block), line_no + text.count("\n") + 1
        return size, header
