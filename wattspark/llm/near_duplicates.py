"""Near-duplicate documents by dart-throwing minwise signatures and banded joins.

Every element of a weighted set owns a region as wide as its weight, into which
darts arrive over time by a hashed Poisson process. Each dart names one
coordinate of the signature, and the earliest dart of each coordinate stays. Two
sets agree in a coordinate with the probability of their weighted Jaccard
similarity, and a set needs about k log k darts for k coordinates, however large
it is. The elements are runs of five words, all of weight 1 or weighted by how
often they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattspark.llm.arrays import SLICE_BYTES, flat_text, mix, ranges, slices, word_hashes
from wattspark.llm.components import connected_components, united
from wattspark.llm.staging import written

WORDS, SIMILARITY = 5, 0.8
#: A pair of similarity 0.8 shares no band of 7 coordinates in 48 with a probability of 0.00001.
BANDS, ROWS = 48, 7
_SIZE = BANDS * ROWS
#: Estimates this far from the threshold, six standard deviations, are settled by comparing the texts.
_DOUBT = 0.13
#: Texts and their bytes in a block; a task compares those of two.
BLOCK_MEMBERS, BLOCK_BYTES = 2048, 8 << 20
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1B54A32D192ED03)


def shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, or of all words of a shorter text, and the texts' offsets."""
    words, upto = word_hashes(data, bounds)
    counts = np.diff(upto)
    runs = np.where(counts >= WORDS, counts - WORDS + 1, np.minimum(counts, 1))
    to = np.concatenate([[0], np.cumsum(runs)])
    starts = np.repeat(upto[:-1] - to[:-1], runs) + np.arange(to[-1])
    ends = np.repeat(upto[1:], runs)
    total = np.zeros(len(starts), np.uint64)
    for k in range(WORDS):
        inside = starts + k < ends
        total = mix(total * _A + np.where(inside, words[np.minimum(starts + k, max(0, len(words) - 1))] if len(words) else 0, np.uint64(k)))
    return total, to


def _weighted(elements: np.ndarray, upto: np.ndarray) -> np.ndarray:
    """Tell the first, second, ... occurrence of an element in a text apart, so that each is a unit of its weight."""
    rows = np.repeat(np.arange(len(upto) - 1), np.diff(upto))
    order = np.lexsort((elements, rows))
    new = np.ones(len(order), bool)
    new[1:] = (elements[order][1:] != elements[order][:-1]) | (rows[order][1:] != rows[order][:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    out = elements.copy()
    out[order] = mix(elements[order] + _B * (np.arange(len(order)) - first).astype(np.uint64))
    return out


def signatures(elements: np.ndarray, upto: np.ndarray, size: int = _SIZE) -> np.ndarray:
    """The earliest dart of each of ``size`` coordinates, a row per text; texts without elements have 0."""
    counts = np.diff(upto)
    signature = np.zeros((len(counts), size), np.uint64)
    waiting, darts = np.flatnonzero(counts), size * np.log(size) + 2 * size
    while len(waiting):
        row = np.repeat(np.arange(len(waiting)), counts[waiting])
        x = elements if len(waiting) == len(counts) else np.concatenate([elements[upto[i] : upto[i + 1]] for i in waiting])
        until = (darts / counts[waiting])[row]
        time, state = np.zeros(len(x)), mix(x ^ _B)
        earliest, kept = np.full(len(waiting) * size, np.inf), []
        while len(row):
            state = mix(state + _A)
            time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
            here = time < until
            row, until, time, state = row[here], until[here], time[here], state[here]
            dart = mix(state ^ _A)
            place = row * size + (dart % np.uint64(size)).astype(np.int64)
            np.minimum.at(earliest, place, time)
            kept.append((place, time, dart))
        found = np.zeros(len(waiting) * size, np.uint64)
        for place, time, dart in kept:
            first = earliest[place] == time
            found[place[first]] = dart[first]
        full = np.isfinite(earliest).reshape(-1, size).all(1)
        signature[waiting[full]] = found.reshape(-1, size)[full]
        waiting, darts = waiting[~full], darts * 2
    return signature


def _sketch(texts: pa.Array, weighted: bool) -> pa.Array:
    """For each text a hash of its signature, one for each band, and a byte for each coordinate, eight to a long."""
    data, bounds = flat_text(texts)
    copies, bands, bytes_ = [], [], []
    for a, b in slices(bounds, SLICE_BYTES // 4):
        elements, upto = shingles(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a])
        found = signatures(_weighted(elements, upto) if weighted else elements, upto)
        keys = np.zeros((b - a, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for k in range(ROWS):
            keys = mix(keys * _A + found.reshape(b - a, BANDS, ROWS)[:, :, k])
        whole = np.zeros(b - a, np.uint64)
        for k in range(BANDS):
            whole = mix(whole * _A + keys[:, k])
        empty = np.diff(upto) == 0
        copies.append(pa.array(whole.view(np.int64), mask=empty))
        bands.append(keys.view(np.int64))
        bytes_.append((found >> np.uint64(32)).astype(np.uint8))
    rows = len(bounds) - 1
    bands = np.concatenate(bands).reshape(-1) if bands else np.zeros(0, np.int64)
    sketch = np.concatenate(bytes_).reshape(-1).view(np.int64) if bytes_ else np.zeros(0, np.int64)
    return pa.StructArray.from_arrays(
        [pa.chunked_array(copies, pa.int64()).combine_chunks(), pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * BANDS, pa.array(bands)), pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * (_SIZE // 8), pa.array(sketch))],
        ["copy", "bands", "sketch"],
    )


def _alike(left: pa.Array, right: pa.Array) -> pa.Array:
    """The estimated similarity of pairs of sketches; chance makes one byte in 256 agree."""
    left, right = (x.flatten().to_numpy(zero_copy_only=False).view(np.uint8).reshape(len(x), _SIZE) for x in (left, right))
    return pa.array(((left == right).mean(1) - 1 / 256) * 256 / 255)


def _pairs(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of places within stretches of these sizes, some 50,000 at a time."""
    last = np.repeat(np.cumsum(sizes), sizes)
    first = np.arange(len(last))
    counts = last - first - 1
    for k in np.split(first, np.flatnonzero(np.diff(np.cumsum(counts) // 50_000)) + 1):
        yield np.repeat(k, counts[k]), ranges(k + 1, counts[k])


def _possible(group: pa.Table) -> pa.Table:
    """Members (key, part, row, sketch) of one key and different parts that may reach the threshold, as stars."""
    group = group.sort_by("key").combine_chunks()
    part, row = group["part"].to_numpy(), group["row"].to_numpy()
    sketch = group["sketch"].combine_chunks().flatten().to_numpy().view(np.uint8).reshape(len(row), _SIZE)
    found = []
    for a, b in _pairs(np.unique(group["key"].to_numpy(), return_counts=True)[1]):
        apart = part[a] != part[b]
        a, b = a[apart], b[apart]
        near = (sketch[a] == sketch[b]).sum(1) >= (SIMILARITY - _DOUBT) * _SIZE
        found.append(united(row[a[near]], row[b[near]]))
    a, b = united(*(np.concatenate([f[k] for f in found]) for k in (0, 1)))
    return pa.table({"a": a, "b": b})


def overlaps(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many elements each two sets share. The sets follow one another in ``elements``."""
    _, codes, counts = np.unique(elements, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sizes)), sizes)
    shared = counts > 1
    place = np.cumsum(shared) - 1
    row, place = row[shared[codes]], place[codes[shared[codes]]]
    order = np.argsort(place, kind="stable")
    row, place = row[order], place[order]
    total, width = np.zeros((len(sizes), len(sizes)), np.float32), 2048
    for first in range(0, int(place[-1]) + 1 if len(place) else 0, width):
        a, b = np.searchsorted(place, [first, first + width])
        has = np.zeros((len(sizes), width), np.float32)
        has[row[a:b], place[a:b] - first] = 1
        total += has @ has.T
    return total


def _true(weighted: bool, group: pa.Table) -> pa.Table:
    """Members (key, row, text) of one key whose exact similarity reaches the threshold, as stars."""
    group = group.sort_by("key").combine_chunks()
    row, (data, bounds) = group["row"].to_numpy(), flat_text(group["text"])
    sets = []
    for a, b in slices(bounds):
        elements, upto = shingles(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a])
        elements = _weighted(elements, upto) if weighted else elements
        sets += [np.unique(elements[x:y]) for x, y in zip(upto[:-1], upto[1:])]
    sizes, found, start = np.array([len(s) for s in sets]), [], 0
    for n in np.unique(group["key"].to_numpy(), return_counts=True)[1].tolist():
        own = sizes[start : start + n]
        both = overlaps(np.concatenate(sets[start : start + n]), own)
        a, b = np.nonzero(np.triu(both >= SIMILARITY * (own[:, None] + own - both.astype(np.float64)), 1))
        found.append(united(row[start + a], row[start + b]))
        start += n
    return pa.table({k: np.concatenate([f[i] for f in found]) for i, k in enumerate("ab")})


def _grouped(members: DataFrame) -> DataFrame:
    """Add a group to ``members`` (key, part, row, share), so that each two of one key and different
    parts meet in a group, which is about two blocks large. ``share`` is a member's share of a block.

    Small keys lie in a group together. The members of a large one are dealt to blocks, of
    which each two form a group, but for blocks of one and the same part."""
    parts = members.groupBy("key", "part").agg(F.sum("share").alias("own"))
    keys = parts.groupBy("key").agg(F.sum("own").alias("whole"), F.sum(F.when(F.col("own") <= 1, F.col("own"))).alias("rest"))
    placed = parts.join(keys, "key").select("key", "part", "own", "whole", F.when(F.col("own") > 1, F.col("part")).otherwise(-1).alias("of"), F.ceil(F.when(F.col("own") > 1, F.col("own")).otherwise(F.col("rest"))).alias("blocks"))
    placed = written(placed, "duplicate-parts")
    pools = max(48, int(placed.agg(F.sum(F.when(F.col("whole") <= 1, F.col("own")))).first()[0] or 0))
    dealt = members.join(placed, ["key", "part"]).withColumn("block", F.pmod(F.xxhash64(F.when(F.col("of") < 0, F.col("part")).otherwise(F.col("row"))), F.col("blocks")))
    small = dealt.where("whole <= 1").withColumn("group", F.pmod(F.xxhash64("key"), F.lit(pools)))

    large = placed.where("whole > 1").select("key", "of", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")).distinct()
    several = large.groupBy("key").agg((F.count("*") > 1).alias("several"))
    one, other = (large.select("key", F.struct("of", "block").alias(k)) for k in ("one", "other"))
    meet = one.join(other, "key").join(several, "key").where("(one < other or not several) and (one.of < 0 or one.of <> other.of)")
    meet = meet.withColumn("group", -1 - F.abs(F.xxhash64("key", "one", "other") / 2).cast("long"))
    meet = meet.select("key", "group", F.explode(F.array_distinct(F.array("one", "other"))).alias("side")).select("key", "group", "side.of", "side.block")
    return small.select(*members.columns, "group").unionByName(dealt.where("whole > 1").join(meet, ["key", "of", "block"]).select(*members.columns, "group"))


def _parts(classes: DataFrame, texts: DataFrame, weighted: bool) -> DataFrame:
    """The groups (node, component) of ``classes`` (row, bands, sketch) with ``texts`` (row, text).

    In each bucket of equal bands all members are compared with the first one, by their
    sketches. Where that doesn't unite them beyond doubt, each two are compared, in tasks
    that give only which of them hang together; what may do so is then compared by the
    texts in the same way. No step makes a row for each pair."""
    members = classes.select("row", F.explode("bands").alias("key"))
    first = members.groupBy("key").agg(F.count("*").alias("n"), F.min("row").alias("first")).where("n > 1").select("key", "first")
    members = written(members.join(first, "key"), "duplicate-buckets")
    sketches = classes.select("row", "sketch")
    pairs = members.where("row <> first").select(F.col("first").alias("a"), F.col("row").alias("b")).distinct()
    compared = pairs.join(sketches.toDF("a", "left"), "a").join(sketches.toDF("b", "right"), "b")
    sure = written(compared.where(F.arrow_udf(_alike, "double")("left", "right") > SIMILARITY + _DOUBT).select("a", "b"), "duplicate-pairs")

    parts = connected_components(sure)
    members = written(members.join(parts, F.col("row") == F.col("node"), "left").select("key", "row", F.coalesce("component", "row").alias("part")), "duplicate-buckets")
    apart = members.groupBy("key").agg(F.min("part").alias("least"), F.max("part").alias("most")).where("least < most")
    members = members.join(apart, "key", "left_semi").withColumn("share", F.lit(1 / BLOCK_MEMBERS))
    grouped = _grouped(members).join(sketches, "row").select("group", "key", "part", "row", "sketch")
    possible = written(grouped.groupBy("group").applyInArrow(_possible, "a long, b long"), "duplicate-pairs")

    clusters = connected_components(possible).select(F.col("node").alias("row"), F.col("component").alias("key"))
    long = texts.join(clusters.select("row"), "row", "left_semi")
    long = written(long, "duplicate-texts")
    share = F.lit(1 / BLOCK_MEMBERS) + F.octet_length("text") / BLOCK_BYTES
    members = clusters.join(long.select("row", share.alias("share")), "row").join(parts, F.col("row") == F.col("node"), "left").select("key", "row", F.coalesce("component", "row").alias("part"), "share")
    grouped = _grouped(written(members, "duplicate-clusters")).join(long, "row").select("group", "key", "row", "text")
    true = grouped.groupBy("group").applyInArrow(lambda group: _true(weighted, group), "a long, b long")
    return connected_components(sure.unionByName(written(true, "duplicate-links")))


def with_duplicate_groups(docs: DataFrame, weighted: bool = False) -> DataFrame:
    """Add group_id and kept to ``docs`` (doc_id, text): documents of one group are linked by
    pairs with a Jaccard similarity of at least 0.8 over runs of five words.

    group_id is the smallest doc_id of the group, of which one row is kept; ``weighted``
    counts repeated runs. Texts with equal signatures count as copies and are compared
    once. A text of fewer words is one run; one without words, or null, is a group of
    its own, and so is its row if it is repeated. Null doc_ids count as the largest.
    The documents are written once with their signatures."""
    staged = written(
        docs.drop("group_id", "kept").withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_own", F.arrow_udf(lambda texts: _sketch(texts, weighted), "struct<copy:bigint,bands:array<bigint>,sketch:array<bigint>>")("text")),
        "duplicate-signatures",
    )
    first = staged.where("_own.copy is not null").groupBy(F.col("_own.copy").alias("copy")).agg(F.min("_row").alias("row"))
    first = written(first, "duplicate-copies")
    classes = written(staged.select(F.col("_row").alias("row"), "_own.bands", "_own.sketch").join(first, "row", "left_semi"), "duplicate-classes")
    groups = _parts(classes, staged.select(F.col("_row").alias("row"), "text"), weighted)
    named = first.join(groups, F.col("row") == F.col("node"), "left").select("copy", F.coalesce("component", "row").alias("_group"))
    keys = written(
        staged.select("_row", "doc_id", F.col("_own.copy").alias("copy")).join(named, "copy", "left")
        .select("_row", "doc_id", F.coalesce("_group", "_row").alias("_group")), "duplicate-groups",
    )
    best = keys.groupBy("_group").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row")).alias("best"))
    found = keys.join(best, "_group").select("_row", F.col("best.doc_id").alias("group_id"), (F.col("_row") == F.col("best._row")).alias("kept"))
    return staged.drop("_own").join(found, "_row").drop("_row")
