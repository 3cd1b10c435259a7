"""Pack documents into training sequences with online, bounded-space best-fit bin packing.

Each partition keeps a fixed number of sequences open. A document goes into the best-fitting one;
if none has enough capacity, the fullest is emitted to free a slot. Only the sequences still open
at the end of a partition are shuffled, to be merged with those of other partitions.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import batched
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.taskcontext import TaskContext

from fondsmith.llm.batches import BATCH_BYTES, split_batch
from fondsmith.llm.frames import sanitize_text
from fondsmith.llm.vocabulary import ID_TYPE, Vocabulary
from fondsmith.llm.workers import prepare_workers
from fondsmith.operators.execution import save_step

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
        "merge_group": pa.int64(),
    }
)
_ID_BYTES = ID_TYPE.itemsize
_PARTITIONS_PER_MERGE = 16
_CAPACITY_KEY = attrgetter("room")


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 1024,
    open_windows: int = 128,
    max_padding: int = 4,
    end_id: int = 0,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and pack every token into exactly one sequence.

    A null or empty text yields only `end_id`. A long text is split into full sequences, and only
    the remainder is bin-packed. Every row is packed, even if its id is null or duplicated. Other
    columns are not read, and empty input gives empty output. Which documents share a sequence
    depends on how the input is partitioned.

    Args:
        length: Maximum number of tokens per sequence.
        open_windows: Number of sequences a task keeps open. Higher values split fewer documents.
        max_padding: Maximum unused capacity in an emitted sequence. Larger gaps are filled with
            the start of another document. Set to `length` to never split a document that fits.
            Only the last sequence in each group of 16 partitions can exceed this limit.

    Returns:
        One row per sequence, with a unique `sequence_id`, `n_tokens`, `ids` as little-endian
        unsigned 32-bit integers, and `pieces` (`doc_id`, `start` in the document, `length`,
        `doc_tokens`, `offset` in the sequence). `ids` is padded to `length` with `pad_id`,
        unless `n_tokens` is a power of two, which already suits a batch of shorter sequences.
    """
    if min(length, open_windows) < 1 or max_padding < 0:
        raise ValueError(
            "length and open_windows must be positive, and max_padding not negative"
        )
    prepare_workers(docs.sparkSession)
    shape = _PackingConfig(length, open_windows, max_padding, pad_id)
    schema = from_arrow_schema(_SEQUENCE_SCHEMA)
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), sanitize_text(text_col).alias("text")
    )
    packed = save_step(
        texts.mapInArrow(partial(_pack_partition, shape, vocabulary, end_id), schema)
    )

    def repack(leftovers: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _repack_leftovers(shape, leftovers), _SEQUENCE_SCHEMA
        )

    leftovers = packed.where("merge_group IS NOT NULL").groupBy("merge_group")
    completed = packed.where("merge_group IS NULL")
    return completed.unionByName(leftovers.applyInArrow(repack, schema)).drop(
        "merge_group"
    )


class _PackingConfig(NamedTuple):
    length: int
    open_windows: int
    max_padding: int
    pad_id: int


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    def part(self, start: int, stop: int) -> "_Piece":
        ids = self.ids[start * _ID_BYTES : stop * _ID_BYTES]
        return _Piece(self.doc_id, self.start + start, self.doc_tokens, ids)


@dataclass
class _Window:
    room: int
    pieces: list[_Piece] = field(default_factory=list)
    merge_group: int | None = None

    def fill(self, piece: _Piece) -> _Piece | None:
        """Append as much of the piece as fits and return the remainder, if any."""
        num_tokens = min(self.room, piece.length)
        self.pieces.append(piece.part(0, num_tokens))
        self.room -= num_tokens
        return (
            piece.part(num_tokens, piece.length) if num_tokens < piece.length else None
        )


class _BestFitPacker:
    """A best-fit bin packer that keeps its open windows sorted, fullest first."""

    def __init__(self, shape: _PackingConfig):
        self.shape = shape
        self.windows: list[_Window] = []

    def add(self, document: _Piece) -> Iterator[_Window]:
        """Pack a document and yield any windows that are closed as a result."""
        for start in range(0, document.length, self.shape.length):
            piece = document.part(start, start + self.shape.length)
            if piece.length == self.shape.length:
                yield _Window(0, [piece])
            else:
                yield from self._place(piece)

    def drain(self) -> Iterator[_Window]:
        """Flush all open windows, filling the fullest with pieces from the emptiest."""
        pending: list[_Piece] = []
        while self.windows or pending:
            window = self.windows.pop(0) if self.windows else _Window(self.shape.length)
            while window.room > self.shape.max_padding and (pending or self.windows):
                pending = pending or self.windows.pop().pieces
                if remainder := window.fill(pending.pop()):
                    pending.append(remainder)
            yield window

    def _place(self, piece: _Piece | None) -> Iterator[_Window]:
        while piece:
            best_index = bisect_left(self.windows, piece.length, key=_CAPACITY_KEY)
            if best_index == self.shape.open_windows:
                fullest = self.windows.pop(0)
                if fullest.room > self.shape.max_padding:
                    piece = fullest.fill(piece)
                yield fullest
                continue
            fits = best_index < len(self.windows)
            window = (
                self.windows.pop(best_index) if fits else _Window(self.shape.length)
            )
            piece = window.fill(piece)
            if window.room:
                insort(self.windows, window, key=_CAPACITY_KEY)
            else:
                yield window


def _pack_partition(
    shape: _PackingConfig,
    vocabulary: Vocabulary,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    packer = _BestFitPacker(shape)

    def iter_windows() -> Iterator[_Window]:
        for document in _tokenize_batches(vocabulary, end_id, batches):
            yield from packer.add(document)
        for leftover in packer.windows:
            leftover.merge_group = partition_id // _PARTITIONS_PER_MERGE
            yield leftover

    return _sequences(shape, 2 * partition_id, iter_windows())


def _tokenize_batches(
    vocabulary: Vocabulary, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[_Piece]:
    for batch in batches:
        for chunk in split_batch(batch["text"]):
            ids, offsets = vocabulary.codec.encode(batch["text"][chunk], end_id)
            for i, doc_id in enumerate(batch["id"][chunk].to_pylist()):
                token_ids = ids[offsets[i] : offsets[i + 1]]
                yield _Piece(doc_id, 0, len(token_ids), token_ids.tobytes())


def _repack_leftovers(
    shape: _PackingConfig, leftovers: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Repack the pieces of partially filled windows, longest first (best-fit decreasing)."""
    pieces = []
    for row in leftovers.sort_by("sequence_id").to_pylist():
        for piece in row["pieces"]:
            ids = row["ids"][piece["offset"] * _ID_BYTES :][
                : piece["length"] * _ID_BYTES
            ]
            pieces.append(
                _Piece(piece["doc_id"], piece["start"], piece["doc_tokens"], ids)
            )
    pieces.sort(key=attrgetter("length"), reverse=True)
    packer = _BestFitPacker(shape)
    windows = [window for piece in pieces for window in packer.add(piece)]
    id_prefix = 2 * leftovers["merge_group"][0].as_py() + 1
    return _sequences(shape, id_prefix, [*windows, *packer.drain()])


def _sequences(
    shape: _PackingConfig, id_prefix: int, windows: Iterable[_Window]
) -> Iterator[pa.RecordBatch]:
    """Convert windows to record batches, assigning sequence ids under a task-unique prefix."""
    rows = (
        _build_sequence_row(shape, *entry)
        for entry in enumerate(windows, id_prefix << 32)
    )
    for batch in batched(rows, BATCH_BYTES // (_ID_BYTES * shape.length) + 1):
        yield pa.RecordBatch.from_pylist(list(batch), _SEQUENCE_SCHEMA)


def _build_sequence_row(
    shape: _PackingConfig, sequence_id: int, window: _Window
) -> dict:
    pieces, num_tokens = [], 0
    for piece in window.pieces:
        pieces.append(
            (piece.doc_id, piece.start, piece.length, piece.doc_tokens, num_tokens)
        )
        num_tokens += piece.length
    padding = (
        shape.pad_id.to_bytes(_ID_BYTES, "little")
        * window.room
        * (num_tokens.bit_count() > 1)
    )
    return {
        "sequence_id": sequence_id,
        "n_tokens": num_tokens,
        "ids": b"".join(piece.ids for piece in window.pieces) + padding,
        "pieces": pieces,
        "merge_group": window.merge_group,
    }
