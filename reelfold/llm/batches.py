"""Run NumPy code on size-limited Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelfold.functions import ColumnOrName
from reelfold.llm.arrays import split_by_weight
from reelfold.llm.corpus import clean_text

ColumnBatch = Mapping[str, np.ndarray | pa.Array | list]

# Intermediate arrays are tens of times larger than the input text.
MAX_TEXT_BATCH_BYTES = 256 * 1024

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_TEXT_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each contains at most `max_bytes` of `text`, or a single row."""
    for batch in batches:
        for row_slice in split_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields mappings of column names to values."""
    arrow_schema = _layout(schema)
    _limit_arrow_batch_size(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        _release_unused_memory()

    return df.mapInArrow(process_partition, schema)


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], ColumnBatch], schema: str
) -> DataFrame:
    """Apply `func` to each batch of `df` produced by `split_text_batches`."""
    return map_batches(
        df, lambda batches: map(func, split_text_batches(batches)), schema
    )


def map_groups(
    df: DataFrame,
    key: Column,
    func: Callable[[pa.Table], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group as one Arrow table. The caller must keep groups small."""
    arrow_schema = _layout(schema)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(pa.Table.from_batches(batches).combine_chunks()):
            yield _to_record_batch(columns, arrow_schema)

    return df.groupBy(key.alias("group")).applyInArrow(process_group, schema)


def make_text_udf(
    func: Callable[[pa.Array], ColumnBatch],
    schema: str,
    max_bytes: int = MAX_TEXT_BATCH_BYTES,
) -> Callable[[ColumnOrName], Column]:
    """Wrap `func` in an Arrow UDF that returns a struct for each input string."""
    arrow_schema = _layout(schema)
    _limit_arrow_batch_size(SparkSession.active())

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = split_text_batches([pa.record_batch({"text": texts})], max_bytes)
        results = [
            _to_record_batch(func(chunk["text"]), arrow_schema).to_struct_array()
            for chunk in chunks
        ]
        return pa.chunked_array(results, pa.struct(arrow_schema)).combine_chunks()

    @arrow_udf(StructType.fromDDL(schema))
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(process_batch, batches)
        _release_unused_memory()

    return lambda text: text_udf(clean_text(text))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a string or binary array with no nulls."""
    _, offsets, data = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array in which each value holds the raw bytes of one row's elements."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | ColumnBatch, offsets: np.ndarray) -> pa.Array:
    """Build one list per row. Elements are structs if `values` is a mapping of columns."""
    if isinstance(values, Mapping):
        values = pa.record_batch(dict(values)).to_struct_array()
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at 2 MB, unless the session already sets a limit.

    At Spark's default of 64 MB, in-flight copies of a batch use hundreds of megabytes of off-heap
    memory per core. DataFrames are evaluated lazily, so the setting must persist after this call.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 8 * MAX_TEXT_BATCH_BYTES)


def _release_unused_memory() -> None:
    """Release unused Arrow memory so reused workers don't retain a task's peak allocation."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _layout(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: ColumnBatch, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [columns[name] for name in arrow_schema.names], schema=arrow_schema
    )
