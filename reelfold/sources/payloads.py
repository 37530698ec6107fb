"""Apply a standard-library decoder to a column of file payloads using Arrow."""

import hashlib
import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from reelfold.schemas import LONG, record
from reelfold.storage import files

_READ_BYTES = 4 * 1024 * 1024


class TransportError(Exception):
    """A file could not be fetched. This does not mean it is corrupt, so the task must fail."""


class _RemoteStream(io.RawIOBase):
    """A stream that distinguishes file system errors from a decoder's `OSError` for corrupt data."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("seek before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer) -> int:
        start = min(self._position, self._size)
        try:
            data = self._file.read_at(min(len(buffer), self._size - start), start)
        except OSError as error:
            raise TransportError(error) from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def close(self) -> None:
        self._file.close()
        super().close()


def open_payload(file_path: str, content: bytes | None) -> IO[bytes]:
    """Open a file payload as a binary stream.

    A file too large to inline has no `content` and is streamed from `file_path`. If that file is
    missing, the stream is empty.
    """
    if content is not None:
        return io.BytesIO(content)
    fs, path = files.resolve_worker_path(file_path)
    try:
        return io.BufferedReader(_RemoteStream(fs.open_input_file(path)), _READ_BYTES)
    except FileNotFoundError:
        return io.BytesIO()


def digest_stream(algorithm: str, stream: IO[bytes]) -> tuple[int, str]:
    """Return the size and hex digest of an entire stream opened with `open_payload`."""
    stream.seek(0)
    digest = hashlib.file_digest(stream, algorithm).hexdigest()
    return stream.seek(0, io.SEEK_END), digest


def digest_payload(
    algorithm: str, file_path: str, content: bytes | None
) -> tuple[int, str]:
    with open_payload(file_path, content) as stream:
        return digest_stream(algorithm, stream)


def get_payload_sizes(
    payloads: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return `passthrough_cols` and `file_bytes` per file. Non-inlined files are opened, not read."""

    def get_size(file_path: str, inline_size: int | None) -> list[tuple]:
        if inline_size is not None:
            return [(inline_size,)]
        with open_payload(file_path, None) as stream:
            return [(stream.seek(0, io.SEEK_END),)]

    inline_sizes = payloads.withColumn("content", octet_length("content"))
    return decode_rows(
        inline_sizes,
        get_size,
        ["file_path", "content"],
        passthrough_cols,
        record(file_bytes=LONG),
    )


def decode_rows(
    df: DataFrame,
    decode: Callable[..., Iterable[tuple | dict]],
    input_cols: Sequence[str],
    passthrough_cols: Sequence[str],
    decoded_schema: StructType,
    rows_per_batch: int = 256,
) -> DataFrame:
    """Call `decode` on each row's `input_cols` and emit one row per value it yields.

    Output rows contain `passthrough_cols` followed by the fields of `decoded_schema`. Results are
    emitted in small batches, so a file's decoded size may far exceed available memory.
    """
    arrow_type = to_arrow_type(decoded_schema)

    def build_output_batch(
        batch: pa.RecordBatch, results: list[tuple[int, tuple]]
    ) -> pa.RecordBatch:
        row_indices, values = zip(*results)
        columns = batch.select(passthrough_cols).take(list(row_indices)).columns
        columns += pa.array(values, arrow_type).flatten()
        return pa.record_batch(
            columns, names=[*passthrough_cols, *decoded_schema.names]
        )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for index, cells in enumerate(zip(*batch.select(input_cols).columns)):
                for values in decode(*(cell.as_py() for cell in cells)):
                    results.append((index, values))
                    if len(results) == rows_per_batch:
                        yield build_output_batch(batch, results)
                        results = []
            if results:
                yield build_output_batch(batch, results)

    projected = df.select(*dict.fromkeys([*passthrough_cols, *input_cols]))
    return projected.mapInArrow(
        decode_partition,
        StructType(
            [*(projected.schema[name] for name in passthrough_cols), *decoded_schema]
        ),
    )
