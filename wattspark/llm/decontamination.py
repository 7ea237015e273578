"""Benchmark passages in documents, found by a Wu-Manber search over words.

The test strings are windows of consecutive benchmark words. For every pair of
neighbouring words a table says how far the search may jump ahead, because no
window can end sooner; where it says zero, the windows that end in this pair are
compared word by word. Windows shorter than the usual length have tables of
their own, as a short pattern would shorten everyone's jumps.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattspark.llm.arrays import flat_text, ranges, slices, word_hashes
from wattspark.llm.staging import written

#: Benchmark text searched for in one pass, and so held by every task. A larger benchmark takes more passes.
PASS_BYTES = 4 << 20
_TABLE = 1 << 18
#: Words that one cursor of the search covers; all cursors of a slice move together.
_STRIPE = 64


class _Windows:
    """Search tables for windows of one length; a window is a row of word numbers."""

    def __init__(self, windows: np.ndarray):
        self.length = windows.shape[1]
        self.block = min(2, self.length)
        self.jump = np.full(_TABLE, self.length - self.block + 1, np.int64)
        for end in range(self.block - 1, self.length):
            keys = self._key(windows[:, end - self.block + 1], windows[:, end])
            np.minimum.at(self.jump, keys, self.length - 1 - end)
        keys = self._key(windows[:, -self.block], windows[:, -1])
        self.order = np.argsort(keys, kind="stable")
        self.keys, self.windows = keys[self.order], windows[self.order]

    def _key(self, before: np.ndarray, last: np.ndarray) -> np.ndarray:
        return (before.astype(np.int64) * 0x9E3779B1 + last) % _TABLE

    def find(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First words and window numbers of all occurrences inside the texts between ``bounds``."""
        first = bounds[:-1] + self.length - 1
        stripes = np.maximum(0, -(-(bounds[1:] - first) // _STRIPE))
        at = ranges(np.zeros(len(first), np.int64), stripes) * _STRIPE + np.repeat(first, stripes)
        limit = np.minimum(at + _STRIPE, np.repeat(bounds[1:], stripes))
        ends = []
        while len(at):
            jump = self.jump[self._key(words[at - self.block + 1], words[at])]
            ends.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            limit, at = limit[at < limit], at[at < limit]
        ends = np.concatenate(ends) if ends else np.zeros(0, np.int64)
        keys = self._key(words[ends - self.block + 1], words[ends])
        low = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, "right") - low
        windows, starts = ranges(low, counts), np.repeat(ends, counts) - self.length + 1
        for k in range(self.length):
            same = words[starts + k] == self.windows[windows, k]
            windows, starts = windows[same], starts[same]
        return starts, self.order[windows]


class _Search:
    """All windows of the given benchmark items."""

    def __init__(self, items: list[tuple[str | None, str | None]], size: int):
        self.names = sorted({n for n, _ in items if n is not None})
        number = {n: i for i, n in enumerate(self.names)}
        hashes, bounds = word_hashes(*flat_text(pa.array([t for _, t in items], pa.string())))
        self.words, numbers = np.unique(hashes, return_inverse=True)
        by_length: dict[int, list] = {}
        for (name, _), a, b in zip(items, bounds[:-1], bounds[1:]):
            if b > a:
                length = min(size, b - a)
                rows = np.lib.stride_tricks.sliding_window_view(numbers[a:b] + 1, length)
                by_length.setdefault(length, []).append((rows, number.get(name, -1)))
        self.groups = []
        for _, parts in sorted(by_length.items()):
            windows, same = np.unique(np.concatenate([r for r, _ in parts]), axis=0, return_inverse=True)
            owners = np.unique(np.stack([same.reshape(-1), np.repeat([i for _, i in parts], [len(r) for r, _ in parts])], 1), axis=0)
            self.groups.append((_Windows(windows.astype(np.int32)), owners))

    def find(self, texts: pa.Array) -> pa.Array:
        """For each text its number of words, the hit spans of words and the items hit."""
        data, bounds = flat_text(texts)
        n_words, spans, items = [], [], []
        for a, b in slices(bounds):
            hashes, upto = word_hashes(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a])
            at = np.minimum(np.searchsorted(self.words, hashes), max(0, len(self.words) - 1))
            words = np.where(self.words[at] == hashes, at + 1, 0) if len(self.words) else np.zeros(len(hashes), np.int64)
            edge, hits = np.zeros(len(words) + 1, np.int64), [np.zeros((0, 2), np.int64)]
            for windows, owners in self.groups:
                starts, which = windows.find(words, upto)
                np.add.at(edge, starts, 1)
                np.add.at(edge, starts + windows.length, -1)
                rows = np.searchsorted(upto, starts, "right") - 1
                low = np.searchsorted(owners[:, 0], which)
                counts = np.searchsorted(owners[:, 0], which, "right") - low
                hits.append(np.unique(np.stack([np.repeat(rows, counts), owners[ranges(low, counts), 1]], 1), axis=0))
            hit = np.concatenate([[False], np.cumsum(edge)[:-1] > 0])
            begins = hit[1:] & ~hit[:-1]
            begins[upto[:-1][upto[:-1] < len(words)]] |= hit[1:][upto[:-1][upto[:-1] < len(words)]]
            stops = np.append(hit[1:], False)[1:] if len(words) else np.zeros(0, bool)
            finishes = hit[1:] & ~stops
            finishes[upto[1:][upto[1:] > 0] - 1] |= hit[1:][upto[1:][upto[1:] > 0] - 1]
            firsts, lasts = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
            cuts = np.searchsorted(firsts, upto)
            pairs = np.unique(np.concatenate(hits), axis=0)
            owned = np.searchsorted(pairs[:, 0], np.arange(b - a + 1))
            for row in range(b - a):
                own = slice(cuts[row], cuts[row + 1])
                n_words.append(int(upto[row + 1] - upto[row]))
                spans.append([{"start": int(x - upto[row]), "end": int(y - upto[row])} for x, y in zip(firsts[own], lasts[own])])
                items.append([self.names[i] for i in pairs[owned[row] : owned[row + 1], 1] if i >= 0])
        kind = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(spans, pa.list_(kind)), pa.array(items, pa.list_(pa.string()))], ["n_words", "spans", "items"])


_FOUND = "struct<n_words:bigint, spans:array<struct<start:bigint,end:bigint>>, items:array<string>>"


def _covered(spans: Column) -> Column:
    """Words inside any of the spans."""
    def add(done: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0), span["end"] - F.greatest(done["upto"], span["start"]))
        return F.struct(F.greatest(done["upto"], span["end"]).alias("upto"), (done["n"] + new).alias("n"))

    zero = F.lit(0).cast("long")
    return F.aggregate(F.array_sort(spans), F.struct(zero.alias("upto"), zero.alias("n")), add, lambda done: done["n"])


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Mark the words of ``docs`` (text) that lie in a window of ``benchmark`` (item_id, text).

    A window is ``window`` consecutive words of an item, or the whole of a
    shorter item. Adds n_words, n_hit (words inside any occurrence), items (ids
    of the items with occurring windows, as sorted strings) and spans (the hit
    stretches as word positions, end exclusive); columns of these names are
    replaced. A null or empty text has no words and no hits, an item without
    words has no windows, an item without an id hits but isn't named, and
    repeated items count once."""
    total = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = 1 + total // PASS_BYTES
    benchmark = benchmark.select(F.col("item_id").cast("string"), "text", F.pmod(F.xxhash64("text"), F.lit(passes)).alias("_pass"))
    docs = docs.drop("n_words", "n_hit", "items", "spans")
    for k in range(passes):
        search = _Search([(r.item_id, r.text) for r in benchmark.where(F.col("_pass") == k).distinct().collect()], window)
        docs = docs.withColumn(f"_found{k}", F.arrow_udf(search.find, _FOUND)("text"))
        if passes > 1:
            docs = written(docs, "benchmark-search")
    found = [F.col(f"_found{k}") for k in range(passes)]
    return (
        docs.withColumn("n_words", found[0]["n_words"])
        .withColumn("spans", F.flatten(F.array(*(x["spans"] for x in found))))
        .withColumn("n_hit", _covered(F.col("spans")))
        .withColumn("items", F.array_sort(F.array_distinct(F.flatten(F.array(*(x["items"] for x in found))))))
        .drop(*(f"_found{k}" for k in range(passes)))
    )
