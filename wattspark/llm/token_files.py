"""Token ids in binary files, compressed per document with a shared dictionary.

Short documents compress badly one by one, so a zstandard dictionary trained on
serialised id arrays is shared by all of them. A file holds

* the magic ``TOKENS01`` and the SHA-256 of the dictionary,
* one zstandard frame per document of its ids (little-endian unsigned 32-bit),
* an index of (doc_id, end of the frame, number of ids) as signed 64-bit integers,
* the number of documents and the position of the index.

The frame of any document can be read with two seeks. The dictionary is a file
of its own, and ``manifest`` is a table of the files with what each one holds.
"""

from __future__ import annotations

import functools
import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattspark.llm.arrays import flat_text
from wattspark.llm.encoding import encoder, tokenizer_file

MAGIC = b"TOKENS01"
_HEAD = len(MAGIC) + 32
#: Stands for a null doc_id in the index.
_NULL = -(1 << 63)
_MANIFEST = "file string, number long, documents long, tokens long"


@functools.cache
def _dictionary(folder: str) -> zstandard.ZstdCompressionDict | None:
    files, root = FileSystem.from_uri(folder)
    with files.open_input_stream(f"{root}/dictionary") as f:
        raw = f.read()
    return zstandard.ZstdCompressionDict(raw) if raw else None


def _digest(dictionary: zstandard.ZstdCompressionDict | None) -> bytes:
    return hashlib.sha256(dictionary.as_bytes() if dictionary else b"").digest()


def train_dictionary(docs: DataFrame, tokenizer: str, sample: int = 2000, most_ids: int = 2048, size: int = 1 << 16) -> bytes:
    """A zstandard dictionary from the ids of at most ``sample`` documents drawn by a
    hash, of which up to ``most_ids`` ids each are used; empty if they are too few
    to train on. The bound concerns this fit alone, every document is written whole."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, ids, upto in encoder(tokenizer).each(*flat_text(batch.column(0))):
                yield pa.RecordBatch.from_arrays([pa.array([ids[a : min(b, a + most_ids)].astype("<u4").tobytes() for a, b in zip(upto[:-1], upto[1:])], pa.binary())], ["ids"])

    drawn = docs.where(F.length("text") > 0).select(F.substring("text", 1, 8 * most_ids).alias("text")).orderBy(F.xxhash64("text")).limit(sample)
    samples = [bytes(r.ids) for r in drawn.mapInArrow(encode, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 0, level: int = 3) -> None:
    """Write the ids of ``docs`` (doc_id, text) in ascending doc_id order to ``folder``.

    Each text is encoded whole and followed by ``end_id``; a null or empty text is
    the end id alone. Null doc_ids come first, repeated ones stay apart, other
    columns are ignored, and no documents make no files. A task that runs twice
    leaves a file that the manifest doesn't name."""
    path = tokenizer_file(tokenizer)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    files, root = FileSystem.from_uri(folder)
    files.create_dir(root)
    with files.open_output_stream(f"{root}/dictionary") as f:
        f.write(train_dictionary(docs, path))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        files, root = FileSystem.from_uri(folder)
        dictionary, number = _dictionary(folder), TaskContext.get().partitionId()
        press = zstandard.ZstdCompressor(level=level, dict_data=dictionary, write_content_size=True, write_dict_id=False)
        name, index, at, end = f"{number:06}-{uuid.uuid4().hex[:8]}.tokens", [], _HEAD, end_id.to_bytes(4, "little")
        with files.open_output_stream(f"{root}/{name}") as out:
            out.write(MAGIC + _digest(dictionary))
            for batch in (b for part in ([first], batches) for b in part):
                ids_of = batch.column(0).fill_null(_NULL).to_numpy()
                for row, ids, upto in encoder(path).each(*flat_text(batch.column(1))):
                    raw = ids.astype("<u4").tobytes()
                    frames = [press.compress(raw[4 * a : 4 * b] + end) for a, b in zip(upto[:-1].tolist(), upto[1:].tolist())]
                    ends = at + np.cumsum([len(x) for x in frames])
                    index.append(np.stack([ids_of[row : row + len(frames)], ends, np.diff(upto) + 1], 1))
                    at = int(ends[-1])
                    out.write(b"".join(frames))
            table = np.concatenate(index).astype("<i8")
            out.write(table.tobytes() + np.array([len(table), at], "<i8").tobytes())
        yield pa.RecordBatch.from_pydict({"file": [name], "number": [number], "documents": [len(table)], "tokens": [int(table[:, 2].sum())]})

    ordered = docs.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(write, _MANIFEST).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder``: doc_id, start (ids of all documents before it), ids
    (little-endian unsigned 32-bit). A file written with another dictionary is an error."""
    manifest = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest").orderBy("number").collect()  # a row per file
    before = np.cumsum([0, *(r.tokens for r in manifest)]).tolist()
    parts = spark.createDataFrame([(r.file, b) for r, b in zip(manifest, before)], "file string, before long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        dictionary = _dictionary(folder)
        press = zstandard.ZstdDecompressor(dict_data=dictionary)
        for name, start in (x for b in batches for x in zip(*(c.to_pylist() for c in b.columns))):
            with files.open_input_file(f"{root}/{name}") as f:
                if f.read(_HEAD) != MAGIC + _digest(dictionary):
                    raise ValueError(f"{name} was not written with the dictionary of {folder}")
                rows, at = np.frombuffer(f.read_at(16, f.size() - 16), "<i8").tolist()
                index = np.frombuffer(f.read_at(24 * rows, at), "<i8").reshape(-1, 3)
                ends, starts = index[:, 1], start + np.cumsum(index[:, 2]) - index[:, 2]
                row, begin = 0, _HEAD
                while row < rows:
                    stop = max(row + 1, int(np.searchsorted(ends, begin + (1 << 21), "right")))
                    raw = f.read_at(int(ends[stop - 1]) - begin, begin)
                    cuts = [0, *(ends[row:stop] - begin).tolist()]
                    ids = [press.decompress(raw[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
                    names = index[row:stop, 0]
                    yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64(), mask=names == _NULL), pa.array(starts[row:stop]), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])
                    row, begin = stop, int(ends[stop - 1])

    return parts.repartition(max(1, len(manifest))).mapInArrow(read, "doc_id long, start long, ids binary")
