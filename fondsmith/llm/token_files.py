"""Bit-packed token id files with random access for training loops.

A dataset is a directory of shards and a Parquet `manifest` that lists them in order. The manifest
is written last and only the shards it lists are read, so orphaned files from failed or duplicate
task attempts are harmless. Shards are little-endian throughout, with this layout:

    blocks          token ids of `bits` bits each, LSB first; each block is byte-aligned
    block offsets   int64: the file offset of each block, followed by the end of the last block
    document ids    int64, ascending; documents with a null id come last and have no entry
    document bounds int64: each document's token offset in the shard, followed by the total
    trailer         bit width, tokens per block, lengths of the three arrays, and magic bytes
"""

import struct
import uuid
from array import array
from collections.abc import Iterator
from functools import partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.taskcontext import TaskContext

from fondsmith.llm.batches import (
    BATCH_BYTES,
    to_binary_array,
    slice_by_size,
    split_batch,
)
from fondsmith.llm.frames import sanitize_text
from fondsmith.llm.vocabulary import ID_TYPE, Vocabulary
from fondsmith.llm.workers import prepare_workers
from fondsmith.sources.folders import Folder

_MAGIC = b"FSTOKEN1"
_TRAILER = struct.Struct("<5q8s")
_OFFSET_TYPE = np.dtype("<i8")
_SHARD_METADATA_FIELDS = (
    "position",
    "first_doc_id",
    "last_doc_id",
    "n_documents",
    "n_tokens",
)
_MANIFEST_SCHEMA = pa.schema(
    {"file": pa.string(), **dict.fromkeys(_SHARD_METADATA_FIELDS, pa.int64())}
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)

# (document ids, concatenated token ids, document boundary offsets)
_EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 0,
    block_tokens: int = 1 << 16,
    shard_tokens: int = 1 << 26,
) -> None:
    """Write each document's token ids followed by `end_id`, ordered by document id.

    Token ids use the minimum bit width that fits the vocabulary. A null or empty text is written
    as just `end_id`, and documents never span shards. Every row is written: duplicate ids are
    ordered by text hash, and null ids sort last. Other columns are not read. Empty input produces
    a dataset with no shards.

    Args:
        path: Output directory. Must be accessible to all executors through PyArrow and must not
            already contain a dataset.
        block_tokens: Number of tokens per block, the smallest unit that is read.
        shard_tokens: Approximate token count at which a task rolls over to a new shard.
    """
    prepare_workers(docs.sparkSession)
    folder = Folder(docs.sparkSession, path)
    texts_df = docs.select(
        F.col(id_col).cast("long").alias("id"), sanitize_text(text_col).alias("text")
    )
    sort_keys = [F.col("id").asc_nulls_last(), F.xxhash64("text")]
    bits = max(vocabulary.size - 1, end_id).bit_length()
    write_shard = partial(_write_shard, folder.uri, bits, block_tokens, shard_tokens)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            (
                batch["id"][row_slice],
                *vocabulary.codec.encode(batch["text"][row_slice], end_id),
            )
            for batch in batches
            for row_slice in split_batch(batch["text"])
        )
        for position, first_batch in zip(
            count(TaskContext.get().partitionId() << 32), encoded
        ):
            manifest_row = write_shard(position, chain([first_batch], encoded))
            yield pa.RecordBatch.from_pylist([manifest_row], _MANIFEST_SCHEMA)

    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    manifest_df = sorted_df.mapInArrow(
        write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
    )
    # The unpartitioned window is safe because there is only one row per file.
    start_offset = F.sum("n_tokens").over(Window.orderBy("position")) - F.col(
        "n_tokens"
    )
    manifest_df.withColumn("start", start_offset).write.parquet(folder / "manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a token dataset, processing its shards in parallel.

    Returns:
        One row per document with `doc_id`, `start` (its token offset in the dataset), `n_tokens`,
        and `ids` as little-endian unsigned 32-bit integers.
    """
    prepare_workers(spark)
    folder = Folder(spark, path)
    manifest_df = spark.read.parquet(folder / "manifest").select("file", "start")
    repartitioned_df = manifest_df.repartition(max(manifest_df.count(), 1))
    return repartitioned_df.mapInArrow(
        partial(_read_shards, folder.uri), from_arrow_schema(_DOCUMENT_SCHEMA)
    )


class TokenShard:
    """Random-access reader for one shard. Does not require Spark. Use as a context manager.

    Attributes:
        doc_ids: Document ids in the shard, excluding trailing documents with a null id.
        bounds: Each document's token offset in the shard, followed by the end offset of the last.
    """

    def __init__(self, uri: str):
        fs, path = _file_system(uri)
        self._file = fs.open_input_file(path)
        trailer_offset = self._file.size() - _TRAILER.size
        trailer = self._file.read_at(_TRAILER.size, max(trailer_offset, 0))
        if trailer_offset < 0 or not trailer.endswith(_MAGIC):
            self._file.close()
            raise ValueError(f"{uri} is not a whole token shard")
        self.bits, self._block_tokens, *lengths, _ = _TRAILER.unpack(trailer)
        index_size = sum(lengths) * _OFFSET_TYPE.itemsize
        index_data = np.frombuffer(
            self._file.read_at(index_size, trailer_offset - index_size), _OFFSET_TYPE
        )
        self._block_offsets, self.doc_ids, self.bounds = np.split(
            index_data, np.cumsum(lengths[:2])
        )

    def __enter__(self) -> "TokenShard":
        return self

    def __exit__(self, *exc_info) -> None:
        self._file.close()

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in `[start, stop)`, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.bounds[-1]:
            raise IndexError(f"The shard has no tokens {start} to {stop}")
        first_block, offset_in_block = divmod(start, self._block_tokens)
        offsets = self._block_offsets[
            first_block : (stop - 1) // self._block_tokens + 2
        ]
        data = np.frombuffer(
            self._file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        blocks = np.split(data, offsets[1:-1] - offsets[0])
        token_ids = [
            unpack_bits(block, self.bits)[: self._block_tokens] for block in blocks
        ]
        return np.concatenate(token_ids)[
            offset_in_block : offset_in_block + stop - start
        ]

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with the given `doc_id`."""
        index = np.searchsorted(self.doc_ids, doc_id)
        if index == len(self.doc_ids) or self.doc_ids[index] != doc_id:
            raise KeyError(doc_id)
        return self.tokens(self.bounds[index], self.bounds[index + 1])


def pack_bits(token_ids: np.ndarray, bits: int) -> np.ndarray:
    """Pack token ids of up to 32 bits into bytes.

    Eight ids fill exactly `bits` bytes, so every eighth id has the same shift and each of the
    eight lanes can be vectorized.
    """
    groups = _pad_and_reshape(token_ids, 8, np.uint64)
    packed = np.zeros((len(groups), bits), np.uint8)
    for lane in range(8):
        first_byte, shift = divmod(lane * bits, 8)
        shifted = groups[:, lane] << shift
        for byte in range((shift + bits + 7) // 8):
            packed[:, first_byte + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.ravel()[: (len(token_ids) * bits + 7) // 8]


def unpack_bits(data: np.ndarray, bits: int) -> np.ndarray:
    """Unpack the output of `pack_bits`, zero-padding the result to a multiple of eight ids."""
    packed = _pad_and_reshape(data, bits, np.uint8)
    groups = np.zeros((len(packed), 8), ID_TYPE)
    for lane in range(8):
        first_byte, shift = divmod(lane * bits, 8)
        shifted = np.zeros(len(packed), np.uint64)
        for byte in range((shift + bits + 7) // 8):
            shifted |= packed[:, first_byte + byte].astype(np.uint64) << 8 * byte
        groups[:, lane] = (shifted >> shift) & ((1 << bits) - 1)
    return groups.ravel()


def _pad_and_reshape(values: np.ndarray, width: int, dtype: type) -> np.ndarray:
    padded = np.zeros((-(-len(values) // width), width), dtype)
    padded.ravel()[: len(values)] = values
    return padded


def _file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_shard(
    folder: str,
    bits: int,
    block_tokens: int,
    shard_tokens: int,
    position: int,
    encoded: Iterator[_EncodedBatch],
) -> dict:
    """Write documents until the shard is full and return its manifest row."""
    fs, path = _file_system(folder)
    fs.create_dir(path)
    file_name = f"{position:016x}-{uuid.uuid4().hex}.tokens"
    block_offsets = array("q", [0])
    doc_ids = array("q")
    doc_offsets = array("q", [0])
    token_buffer = np.zeros(0, ID_TYPE)
    with fs.open_output_stream(f"{path}/{file_name}") as file:

        def write_blocks(token_ids: np.ndarray) -> None:
            for start in range(0, len(token_ids), block_tokens):
                file.write(pack_bits(token_ids[start : start + block_tokens], bits))
                block_offsets.append(file.tell())

        for batch_doc_ids, token_ids, batch_offsets in encoded:
            doc_ids.extend(batch_doc_ids.drop_null().to_pylist())
            doc_offsets.extend(batch_offsets[1:] + doc_offsets[-1])
            token_buffer = np.concatenate([token_buffer, token_ids])
            full_blocks, token_buffer = np.split(
                token_buffer, [len(token_buffer) // block_tokens * block_tokens]
            )
            write_blocks(full_blocks)
            if doc_offsets[-1] >= shard_tokens:
                break
        write_blocks(token_buffer)
        index_arrays = [
            np.asarray(values, _OFFSET_TYPE)
            for values in (block_offsets, doc_ids, doc_offsets)
        ]
        file.write(np.concatenate(index_arrays).tobytes())
        file.write(_TRAILER.pack(bits, block_tokens, *map(len, index_arrays), _MAGIC))
    return {
        "file": file_name,
        "position": position,
        "first_doc_id": min(doc_ids, default=None),
        "last_doc_id": max(doc_ids, default=None),
        "n_documents": len(doc_offsets) - 1,
        "n_tokens": doc_offsets[-1],
    }


def _read_shards(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for manifest_row in chain.from_iterable(batch.to_pylist() for batch in batches):
        with TokenShard(f"{folder}/{manifest_row['file']}") as shard:
            null_ids = pa.nulls(len(shard.bounds) - 1 - len(shard.doc_ids), pa.int64())
            doc_ids = pa.concat_arrays([pa.array(shard.doc_ids), null_ids])
            for row_slice in slice_by_size(
                shard.bounds, BATCH_BYTES // ID_TYPE.itemsize
            ):
                offsets = shard.bounds[row_slice.start : row_slice.stop + 1]
                token_ids = to_binary_array(
                    shard.tokens(offsets[0], offsets[-1]), offsets - offsets[0]
                )
                starts = offsets[:-1] + manifest_row["start"]
                yield pa.record_batch(
                    [doc_ids[row_slice], starts, np.diff(offsets), token_ids],
                    _DOCUMENT_SCHEMA,
                )
