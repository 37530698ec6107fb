"""Read and write token ids as Simple-8b files, in ascending `doc_id` order.

A token folder contains `shards/` and a Parquet table `manifest/` that lists them in order. Each
task attempt writes to unique file names, and only files in the manifest are read, so a lost
executor can't corrupt the result. A shard is the concatenation of these little-endian arrays:

    header          8 bytes "RFS8B001"; int64 documents, blocks, words, escapes and distinct ids
    doc_ids         int64 per document
    doc_offsets     int64 start offset of each document's ids, plus an end offset
    word_offsets    int64 start offset into words for each block of 1024 ids, plus an end offset
    escape_offsets  like word_offsets, but into escapes
    words           uint64; see `simple8b`
    escapes         uint32
    vocabulary      uint32: the shard's distinct ids, by descending frequency

Each id is encoded as its index in the vocabulary, so frequent tokens take fewer bits.
"""

from collections.abc import Iterator
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelfold.llm import corpus, simple8b
from reelfold.llm.arrays import offsets_of, split_by_weight
from reelfold.llm.batches import (
    ColumnBatch,
    to_binary_array,
    map_batches,
    split_text_batches,
)
from reelfold.llm.encoding import TOKEN_ID_DTYPE, Encoder
from reelfold.llm.simple8b import BLOCK_IDS
from reelfold.operators.partitioning import estimate_task_count
from reelfold.storage import files
from reelfold.storage.scratch import Workspace

_MAGIC = b"RFS8B001"
_SHARD_SUMMARY_SCHEMA = (
    "file string, first_doc_id long, n_docs long, n_tokens long, n_bytes long"
)
_IDS_PER_BATCH = 512 * BLOCK_IDS


class Shard(NamedTuple):
    """The arrays of one shard file. Any range of ids can be decoded independently."""

    doc_ids: np.ndarray
    doc_offsets: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray
    vocabulary: np.ndarray

    @classmethod
    def of(cls, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> "Shard":
        dict_encoded = pa.array(ids).dictionary_encode()
        codes = dict_encoded.indices.to_numpy()
        frequency_order = np.argsort(-np.bincount(codes), kind="stable")
        ranks = np.argsort(frequency_order).astype(TOKEN_ID_DTYPE)
        chunks = np.split(codes, range(_IDS_PER_BATCH, len(codes), _IDS_PER_BATCH))
        words, escapes, *block_offsets = zip(
            *(simple8b.encode(ranks[chunk]) for chunk in chunks)
        )
        return cls(
            doc_ids,
            offsets_of(lengths),
            *(
                offsets_of(np.concatenate([*map(np.diff, offsets)]))
                for offsets in block_offsets
            ),
            *map(np.concatenate, (words, escapes)),
            dict_encoded.dictionary.to_numpy()[frequency_order],
        )

    @classmethod
    def parse(cls, content: bytes | pa.Buffer) -> "Shard":
        """Parse a shard as zero-copy views of `content`, which may be memory-mapped."""
        if bytes(content[:8]) != _MAGIC:
            raise ValueError("not a token shard")
        num_docs, num_blocks, num_words, num_escapes, vocab_size = np.frombuffer(
            content, "<i8", 5, 8
        ).tolist()
        *split_points, end = np.cumsum(
            [6, num_docs, num_docs + 1, num_blocks + 1, num_blocks + 1, num_words]
        ).tolist()
        if len(content) != 8 * end + TOKEN_ID_DTYPE.itemsize * (
            num_escapes + vocab_size
        ):
            raise ValueError("token shard is cut short or overlong")
        _, *index_arrays, packed_words = np.split(
            np.frombuffer(content, "<i8", end), split_points
        )
        uint32_arrays = np.split(
            np.frombuffer(content, TOKEN_ID_DTYPE, offset=8 * end), [num_escapes]
        )
        return cls(*index_arrays, packed_words.view("<u8"), *uint32_arrays)

    def write(self, stream: pa.NativeFile) -> None:
        counted_arrays = (
            self.doc_ids,
            self.word_offsets[1:],
            self.words,
            self.escapes,
            self.vocabulary,
        )
        for section in (_MAGIC, np.array([*map(len, counted_arrays)], "<i8"), *self):
            stream.write(section)

    def ids(self, start: int, stop: int) -> np.ndarray:
        start_block = start // BLOCK_IDS
        stop_block = -(-stop // BLOCK_IDS)
        decoded = simple8b.decode(
            self.words[self.word_offsets[start_block] : self.word_offsets[stop_block]],
            self.escapes[
                self.escape_offsets[start_block] : self.escape_offsets[stop_block]
            ],
        )
        return self.vocabulary[
            decoded[start - start_block * BLOCK_IDS : stop - start_block * BLOCK_IDS]
        ]


def write_token_files(
    docs: DataFrame, encoder: Encoder, folder: str, shard_tokens: int = 8_000_000
) -> None:
    """Encode all documents into a new token folder, in shards of about `shard_tokens` ids.

    A null or empty text produces only the end token id. Texts are never truncated or split across
    shards. Rows with a null `doc_id` are dropped, and the rest are deduplicated on it
    (`corpus.deduplicate_by_doc_id`). Other columns are ignored, and empty input produces an empty
    manifest. Raises `FileExistsError` if the folder already has a manifest.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    files.make_folder(spark, f"{folder}/shards")
    shards_dir = files.qualify_path(spark, f"{folder}/shards")

    def write_shard(chunks: list[tuple[np.ndarray, ...]]) -> ColumnBatch:
        shard = Shard.of(*map(np.concatenate, zip(*chunks)))
        file_name = f"{shard.doc_ids[0]:020d}-{uuid4().hex}.s8b"
        filesystem, path = files.resolve_worker_path(f"{shards_dir}/{file_name}")
        with filesystem.open_output_stream(path) as stream:
            shard.write(stream)
            num_bytes = stream.tell()
        return {
            "file": [file_name],
            "first_doc_id": shard.doc_ids[:1],
            "n_docs": [len(shard.doc_ids)],
            "n_tokens": shard.doc_offsets[-1:],
            "n_bytes": [num_bytes],
        }

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        chunks, num_buffered_tokens = [], 0
        for batch in split_text_batches(batches):
            ids = encoder(batch["text"])
            chunks.append(
                (batch["doc_id"].to_numpy().copy(), np.diff(ids.offsets), ids.values)
            )
            num_buffered_tokens += len(ids.values)
            if num_buffered_tokens >= shard_tokens:
                yield write_shard(chunks)
                chunks, num_buffered_tokens = [], 0
        if chunks:
            yield write_shard(chunks)

    with Workspace() as workspace:
        summaries = workspace.store(
            map_batches(
                corpus.documents(docs).orderBy("doc_id"),
                write_partition,
                _SHARD_SUMMARY_SCHEMA,
            )
        )
        start_offset = F.sum("n_tokens").over(Window.orderBy("first_doc_id")) - col(
            "n_tokens"
        )
        summaries.withColumn("start", start_offset).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token folder as one row per document: `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the total token count of all preceding documents. `ids` is binary and holds
    little-endian unsigned 32-bit integers.
    """
    files.require_paths(spark, {"token manifest": f"{folder}/manifest/_SUCCESS"})
    shards_dir = files.qualify_path(spark, f"{folder}/shards")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for manifest_row in (row for batch in batches for row in batch.to_pylist()):
            filesystem, path = files.resolve_worker_path(
                f"{shards_dir}/{manifest_row['file']}"
            )
            with filesystem.open_input_file(path) as stream:
                shard = Shard.parse(stream.read_buffer())
            lengths = np.diff(shard.doc_offsets)
            for rows in split_by_weight(lengths, _IDS_PER_BATCH):
                ids = shard.ids(
                    shard.doc_offsets[rows.start], shard.doc_offsets[rows.stop]
                )
                yield {
                    "doc_id": shard.doc_ids[rows],
                    "start": manifest_row["start"] + shard.doc_offsets[rows],
                    "n_tokens": lengths[rows],
                    "ids": to_binary_array(ids, offsets_of(lengths[rows])),
                }

    manifest = spark.read.parquet(f"{folder}/manifest")
    repartitioned = manifest.repartition(
        estimate_task_count(spark, manifest.count(), 2)
    )
    return map_batches(
        repartitioned,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )
