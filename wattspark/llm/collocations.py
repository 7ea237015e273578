"""Phrases whose words occur together far more often than chance would have it.

Texts are cut by prefix-free parsing: wherever a hash of four words hits a fixed
value, one chunk ends and the next begins, the four words belonging to both. Equal
passages so give equal chunks wherever they stand, and each different chunk is kept
once with its frequency. Phrases are counted inside these, and one that begins in
the shared words counts for the later chunk only.

A phrase is as frequent as its least frequent part at most. So passes over the
chunks first add up hashes of phrases, a word longer each time, of those alone whose
two shorter parts may be frequent. A bitmap of fixed size holds which hashes are. The
last pass counts the phrases themselves that the bitmaps let through, so the
result is exact whatever hashes coincide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattspark.llm.arrays import flat_text, mix, ranges, slices, span_hashes, word_spans
from wattspark.llm.staging import written

#: Words that two chunks share, one less than those of the longest phrase, and the mean number of words from one chunk to the next.
OVERLAP, STRIDE = 4, 48
#: Bits of the map of frequent hashes of each phrase length, 8 MB, which every task holds.
_BITS = 1 << 26
#: Counts that a task gathers before it adds them up.
_HELD = 1 << 21
_SPREAD = np.uint64(0x9E3779B97F4A7C15)

_LETTERS = np.ones(256, bool)
_LETTERS[[9, 32]] = False
_BREAKS = np.zeros(256, bool)
_BREAKS[[10, 11, 12, 13, *b".,;:!?"]] = True
_LETTERS &= ~_BREAKS


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The parts of UTF-8 ``data`` from each start to its end."""
    counts = ends - starts
    offsets = np.concatenate([[0], np.cumsum(counts)])
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[ranges(starts, counts)])])


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case bytes, starts and ends of words, the texts' offsets, and the number of the piece that each word is in."""
    lower, starts, ends, upto = word_spans(data, bounds, _LETTERS)
    breaks = np.concatenate([[0], np.cumsum(_BREAKS[data])])
    return lower, starts, ends, upto, breaks[starts]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chunks of texts (lang, text): words with one space between them, or a line end between pieces."""
    for batch in batches:
        data, bounds = flat_text(batch["text"])
        for a, b in slices(bounds):
            lower, starts, ends, upto, piece = _words(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a])
            if not len(starts):
                continue
            lengths = ends - starts
            to = np.cumsum(lengths + 1) - lengths - 1
            clean = np.full(int(to[-1] + lengths[-1]) + 1, 32, np.uint8)
            clean[ranges(to, lengths)] = lower[ranges(starts, lengths)]
            clean[to[1:][piece[1:] != piece[:-1]] - 1] = 10

            row, words, window = np.repeat(np.arange(b - a), np.diff(upto)), span_hashes(lower, starts, ends), np.zeros(len(starts), np.uint64)
            for k in range(OVERLAP):
                window = mix(window * _SPREAD + np.roll(words, -k))
            place = np.arange(len(starts))
            first = (window % np.uint64(STRIDE) == 0) & (place + OVERLAP <= upto[row + 1])
            first[upto[:-1][np.diff(upto) > 0]] = True
            first = np.flatnonzero(first)
            after = np.append(first[1:], len(starts))
            last = after == upto[row[first] + 1]
            end = np.where(last, after, after + OVERLAP) - 1
            yield pa.RecordBatch.from_arrays(
                [batch["lang"].take(pa.array(row[first] + a)), _strings(clean, to[first], to[end] + lengths[end]).cast(pa.string()), pa.array(last), pa.array(after - first)],
                ["lang", "chunk", "last", "words"],
            )


class _Chunks:
    """Chunks (lang, chunk, last, n) of a batch, in which phrases of any size are found by their first words."""

    def __init__(self, batch: pa.RecordBatch, a: int, b: int, data: np.ndarray, bounds: np.ndarray):
        self.langs, last, self.weight = batch["lang"].slice(a, b - a), batch["last"].to_numpy(zero_copy_only=False)[a:b], batch["n"].to_numpy()[a:b]
        self.lower, self.starts, self.ends, upto, self.piece = _words(data, bounds)
        self.row = np.repeat(np.arange(b - a), np.diff(upto))
        self.own = upto[1:] - np.where(last, 0, OVERLAP)  # words that later chunks don't repeat
        coded = self.langs.dictionary_encode()
        names, edges = flat_text(coded.dictionary)
        self.salt = _SPREAD * span_hashes(names, edges[:-1], edges[1:])[coded.indices.to_numpy()]

    def first_words(self, size: int) -> np.ndarray:
        """Where phrases of ``size`` words begin."""
        first = np.arange(len(self.starts) - size + 1)
        return first[(first < self.own[self.row[first]]) & (self.row[first] == self.row[first + size - 1]) & (self.piece[first] == self.piece[first + size - 1])]

    def keys(self, first: np.ndarray, size: int) -> np.ndarray:
        """Places in a bitmap."""
        return mix(span_hashes(self.lower, self.starts[first], self.ends[first + size - 1]) + self.salt[self.row[first]]) & np.uint64(_BITS - 1)


def _each(batch: pa.RecordBatch) -> Iterator[_Chunks]:
    data, bounds = flat_text(batch["chunk"])
    for a, b in slices(bounds):
        yield _Chunks(batch, a, b, data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a])


def _has(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return (bits[keys >> np.uint64(5)] >> (keys & np.uint64(31)).astype(np.uint32)) & np.uint32(1) == 1


def _summed(tables: Iterator[pa.Table], by: list[str]) -> Iterator[pa.RecordBatch]:
    """The sums of n in a task's tables, which are added up whenever there are ``_HELD`` rows."""
    held, rows = [], 0
    for table in chain(tables, [None]):
        if table is not None:
            held.append(table)
            rows += len(table)
        if held and (table is None or rows >= _HELD):
            found = pa.concat_tables(held).combine_chunks().group_by(by, use_threads=False).aggregate([("n", "sum")])
            held, rows = [pa.table([*(found[k] for k in by), found["n_sum"]], [*by, "n"])], len(found)
            if table is None or rows >= _HELD // 2:
                yield from held[0].to_batches(max_chunksize=1 << 16)
                held, rows = [], 0


def _hashes(size: int, shorter: Broadcast | None) -> Callable:
    """How often each hash of phrases of ``size`` words occurs, if ``shorter`` has both parts that are a word shorter."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for chunks in _each(batch):
                first = chunks.first_words(size)
                if size > 1:
                    parts = np.zeros(len(chunks.starts), bool)
                    parts[first] = parts[first + 1] = True
                    whole = np.flatnonzero(parts)
                    parts[whole] = _has(shorter.value, chunks.keys(whole, size - 1))
                    first = first[parts[first] & parts[first + 1]]
                yield pa.table({"key": chunks.keys(first, size).astype(np.int64), "n": chunks.weight[chunks.row[first]]})

    return lambda batches: _summed(found(batches), ["key"])


def _phrases(frequent: list[Broadcast]) -> Callable:
    """How often each phrase occurs whose hash is frequent among those of its size."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for chunks in _each(batch):
                for size, bits in enumerate(frequent, 1):
                    first = chunks.first_words(size)
                    first = first[_has(bits.value, chunks.keys(first, size))]
                    row = chunks.row[first]
                    phrases = _strings(chunks.lower, chunks.starts[first], chunks.ends[first + size - 1]).cast(pa.string())
                    yield pa.table({"lang": chunks.langs.take(pa.array(row)), "phrase": phrases, "size": np.full(len(first), size, np.int32), "n": chunks.weight[row]})

    return lambda batches: _summed(found(batches), ["lang", "phrase", "size"])


def _bitmap(keys: DataFrame) -> np.ndarray:
    """One bit for each of ``keys`` (key)."""
    words = keys.groupBy(F.shiftright("key", 5).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(key % 32 as int))")).alias("bits")).toPandas()  # _BITS / 32 rows at most
    found = np.zeros(_BITS // 32, np.uint32)
    found[words["at"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return found


def frequent_phrases(texts: DataFrame, longest: int = 5, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times or more in a language of
    ``texts`` (lang, text), as lang, phrase, size, f; and each language's number of words, as lang, n."""
    if not 1 <= longest <= OVERLAP + 1:
        raise ValueError(f"longest must be from 1 to {OVERLAP + 1}")
    rows = texts.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    cut = rows.mapInArrow(_chunks, "lang string, chunk string, last boolean, words long")
    chunks = written(cut.groupBy("lang", "chunk", "last", "words").agg(F.count("*").alias("n")), "phrase-chunks")
    totals = chunks.groupBy("lang").agg(F.sum(F.col("n") * F.col("words")).alias("n"))
    chunks, frequent = chunks.drop("words"), []
    for size in range(1, longest + 1):
        counted = chunks.mapInArrow(_hashes(size, frequent[-1] if frequent else None), "key long, n long")
        kept = counted.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        frequent.append(texts.sparkSession.sparkContext.broadcast(_bitmap(kept)))
    counted = chunks.mapInArrow(_phrases(frequent), "lang string, phrase string, size int, n long")
    return written(counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("f")).where(F.col("f") >= least), "frequent-phrases"), totals


def _joined(words, start, count) -> F.Column:
    return F.array_join(F.slice(words, start, count), " ")


def collocations(texts: DataFrame, longest: int = 5, least: int = 100, absorbed: int = 100, most: int = 2000) -> DataFrame:
    """The ``most`` strongest collocations of each language of ``texts`` (lang, text).

    Words are what white space and ``.,;:!?`` leave, with A-Z as a-z; phrases have two to
    ``longest`` of them, none beyond such a mark or a line end, and occur ``least`` times
    or more. A phrase of frequency a, cut into parts of frequencies l and r, scores
    floor(1000 a n / (l r)) among n words, and its weakest cut counts. It is dropped if a
    longer one that contains it has ``absorbed`` percent of its frequency.

    Gives lang, rank, phrase, a, l, r, n and score; ties go to the higher a, then to the
    first phrase in byte order. A null lang is ``und``; null and empty texts have no words;
    repeated rows count each; other columns are ignored; no rows give no rows."""
    every, totals = frequent_phrases(texts, longest, least)
    known = every.select("lang", "phrase", "f")
    phrases = every.where("size > 1").select("lang", "phrase", "size", F.col("f").alias("a"))
    words = F.split("phrase", " ")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", _joined(words, 1, F.col("k")).alias("head"), _joined(words, F.col("k") + 1, F.col("size") - F.col("k")).alias("tail"))
    cuts = cuts.join(known.toDF("lang", "head", "l"), ["lang", "head"]).join(known.toDF("lang", "tail", "r"), ["lang", "tail"]).join(totals, "lang")
    score = F.expr("(cast(a as decimal(17,0)) * cast(n as decimal(17,0)) * 1000) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))

    inner = phrases.where("size > 2").select(
        "lang", F.col("a").alias("longer"), "size", words.alias("words"), F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("part")
    ).withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("part") + 1)))
    inner = inner.groupBy("lang", _joined(F.col("words"), F.col("start"), F.col("part")).alias("phrase")).agg(F.max("longer").alias("longer"))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("cut.a")))

    # First within many parts of a language, then among what is left of it.
    best = [F.desc("cut.score"), F.desc("cut.a"), F.asc("phrase")]
    for part in ([F.pmod(F.xxhash64("phrase"), F.lit(256))], []):
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", *part).orderBy(*best))).where(F.col("rank") <= most)
    return kept.select("lang", "rank", "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")
