"""Packing of token sequences into windows of a fixed length.

Each partition keeps a fixed number of open windows. A piece goes to the open
window that it fills best; when none has room, the fullest window is emitted
and a new one opened. What is still open at the end of the partitions is packed
once more, longest pieces first, in groups that grow in number with the input.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattspark.llm.arrays import flat_text
from wattspark.llm.encoding import encoder, tokenizer_file
from wattspark.llm.staging import written

#: Pieces that one task packs in the second pass.
LEFTOVER_PIECES = 10_000
#: Numbers of the second pass's windows lie above those of all first-pass partitions.
_SECOND_PASS = 1 << 30


class Windows:
    """Open windows of one partition. Closed windows are handed to ``emit`` with their pieces."""

    def __init__(self, size: int, most_open: int, first_number: int, emit):
        self.size, self.most_open, self.number, self.emit = size, most_open, first_number, emit
        self.rooms: list[tuple[int, int]] = []  # free tokens and number of each open window, fullest first
        self.pieces: dict[int, list] = {}

    def place(self, length: int, piece) -> None:
        at = bisect_left(self.rooms, (length, -1))
        if at < len(self.rooms):
            room, number = self.rooms.pop(at)
        else:
            if len(self.rooms) >= self.most_open:
                self._close(0, False)
            room, number = self.size, self.number
            self.number += 1
            self.pieces[number] = []
        self.pieces[number].append((self.size - room, piece))
        insort(self.rooms, (room - length, number))
        if room == length:
            self._close(0, False)

    def _close(self, at: int, unfinished: bool) -> None:
        number = self.rooms.pop(at)[1]
        for offset, piece in self.pieces.pop(number):
            self.emit(piece, number, offset, unfinished)

    def finish(self) -> None:
        """Emit what is open, marked as unfinished."""
        while self.rooms:
            self._close(0, True)


def _schema(docs: DataFrame) -> T.StructType:
    return (
        T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType)])
        .add("start", "long").add("length", "long").add("ids", "binary").add("doc_tokens", "long")
        .add("sequence_id", "long").add("offset", "long").add("unfinished", "boolean")
    )


class _Rows:
    """Collects emitted pieces and gives them out as record batches."""

    def __init__(self, doc_type: pa.DataType):
        self.types = [doc_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
        self.rows: list[tuple] = []

    def add(self, piece, number, offset, unfinished) -> None:
        self.rows.append((*piece, number, offset, unfinished))

    def take(self) -> Iterator[pa.RecordBatch]:
        if self.rows:
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "unfinished"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*self.rows), self.types)], names)
            self.rows = []


def pack(docs: DataFrame, size: int = 2048, most_open: int = 64, end_id: int = 1, tokenizer: str | None = None) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text) into windows of ``size`` tokens.

    Every text is encoded whole and ends with ``end_id``. A document longer than
    a window fills windows of its own; its rest is placed like a short document.
    A null or empty text is its end id alone. Repeated rows are packed each for
    itself, a null doc_id stays null, other columns are ignored, and no
    documents give no rows.

    One row per piece: doc_id, start (the document's tokens before it), length,
    ids (little-endian unsigned 32-bit), doc_tokens, sequence_id, offset in the
    window. The second pass leaves windows partly empty only at its very end."""
    path = tokenizer_file(tokenizer)
    schema = _schema(docs)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rows, windows = encoder(path), None, None
        for batch in batches:
            if rows is None:
                rows = _Rows(batch.schema.field(0).type)
                windows = Windows(size, most_open, TaskContext.get().partitionId() << 32, rows.add)
            names = batch.column(0).to_pylist()
            for row, ids, upto in known.each(*flat_text(batch.column(1))):
                raw = ids.astype("<u4").tobytes()
                for name, a, b in zip(names[row:], upto[:-1].tolist(), upto[1:].tolist()):
                    total = b - a + 1
                    text = raw[4 * a : 4 * b] + end_id.to_bytes(4, "little")
                    for start in range(0, total, size):
                        length = min(size, total - start)
                        windows.place(length, (name, start, length, text[4 * start : 4 * (start + length)], total))
                yield from rows.take()
        if rows is not None:
            windows.finish()
            yield from rows.take()

    def second(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = windows = None
        for batch in batches:
            if rows is None:
                rows = _Rows(batch.schema.field(0).type)
                windows = Windows(size, LEFTOVER_PIECES, (_SECOND_PASS + TaskContext.get().partitionId()) << 32, rows.add)
            for piece in zip(*(c.to_pylist() for c in batch.columns[:5])):
                windows.place(piece[2], piece)
            yield from rows.take()
        if rows is not None:
            windows.finish()
            yield from rows.take()

    packed = written(docs.select("doc_id", "text").mapInArrow(first, schema), "packed-windows")
    open_pieces = packed.where("unfinished")
    groups = 1 + open_pieces.count() // LEFTOVER_PIECES
    merged = (
        open_pieces.repartition(groups, "sequence_id")
        .sortWithinPartitions(F.desc("length"), "doc_id", "start")
        .mapInArrow(second, schema)
    )
    return packed.where("not unfinished").unionByName(merged).drop("unfinished")
