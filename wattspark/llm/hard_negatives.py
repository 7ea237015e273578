"""Hard negatives: vectors of another label that lie nearly as close to an anchor as its positives.

The dimensions of a vector are cut into segments, of which the mean and the
deviation are kept. Within a segment the inner product of two vectors is the
product of their means, times its length, give or take the product of their
deviations. Summed up, that bounds a score. Vectors whose bounds can't change an
anchor's best finds are passed over, the others are looked at in finer segments,
and only what is left is scored exactly.

The vectors are dealt to blocks that a task holds in memory, and every anchor
visits every block. What it finds there, a few vectors, is merged afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattspark.llm.arrays import ranges
from wattspark.llm.staging import written

#: Numbers in a block of vectors, 64 MB, and fewest blocks, for parallel work.
BLOCK_VALUES, LEAST_BLOCKS = 1 << 24, 12
#: Segments on each level, from coarse to fine.
SEGMENTS = (4, 16)
#: Largest whole number that a component may become; larger ones could exceed a long when multiplied and summed.
LARGEST = 1 << 24
_ANCHORS, _ROWS = 256, 8192


def summaries(x: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Means and deviations of the segments of each row, scaled so that products of rows of
    them bound the rows' inner products: means @ means +- deviations @ deviations."""
    cuts = np.linspace(0, x.shape[1], min(segments, x.shape[1]) + 1).astype(int)
    width = np.diff(cuts)
    means = np.add.reduceat(x, cuts[:-1], 1) / width
    deviations = np.add.reduceat((x - np.repeat(means, width, 1)) ** 2, cuts[:-1], 1)
    return means * np.sqrt(width), np.sqrt(deviations)


def _exact(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, by the fastest type that holds them exactly."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


def best_within(q: np.ndarray, q_label: np.ndarray, q_id: np.ndarray, x: np.ndarray, label: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray, most: int, same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor ``q`` and each of its windows of scores from ``low`` to ``high`` (a row per anchor)
    the ``most`` best rows of ``x``, which are in order of their ids: of the same label, or of other ones.

    Gives anchors, windows, rows and scores. The anchor's own id is left out."""
    windows = low.shape[1]
    worst = low.astype(np.float64)  # what a row must reach to matter: a full window asks for more than its last find
    group, row, score = (np.zeros(0, np.int64) for _ in range(3))
    anchors = [summaries(q.astype(np.float64), s) for s in SEGMENTS]
    start, size = 0, 4 * most
    while start < len(x):
        part = np.arange(start, min(start + size, len(x)))
        start, size = start + size, min(2 * size, _ROWS)
        least, top = worst.min(1), high.max(1)
        for segments, (means, deviations) in zip(SEGMENTS, anchors):
            own = summaries(x[part].astype(np.float64), segments)
            middle, reach = means @ own[0].T, deviations @ own[1].T
            reach += 1e-9 * (1 + np.abs(middle) + reach)
            part = part[((middle + reach >= least[:, None]) & (middle - reach <= top[:, None])).any(0)]
        if not len(part):
            continue
        scores = _exact(q, x[part])
        fits = ((q_label[:, None] == label[part]) == same) & (q_id[:, None] != ids[part])
        found = [(group, row, score)]
        for w in range(windows):
            a, b = np.nonzero(fits & (scores >= worst[:, w, None]) & (scores <= high[:, w, None]))
            found.append((a * windows + w, part[b], scores[a, b]))
        group, row, score = (np.concatenate(k) for k in zip(*found))
        order = np.lexsort((row, -score, group))
        group, row, score = group[order], row[order], score[order]
        counts = np.bincount(group, minlength=len(q) * windows)
        place = ranges(np.zeros(len(counts), np.int64), counts)
        full = place == most - 1
        worst.reshape(-1)[group[full]] = score[full] + 1  # a later row loses a tie
        group, row, score = (v[place < most] for v in (group, row, score))
    return group // windows, group % windows, row, score


def _numbers(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _search(most: int, same: bool) -> Callable:
    """Rows of a block, then its anchors with their windows, give the anchors' best finds in the block."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, held = None, [], None
        for batch in batches:
            blocks, anchor = batch["block"].to_numpy(), batch["anchor"].to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((blocks[1:] != blocks[:-1]) | (anchor[1:] != anchor[:-1])) + 1
            for a, b in zip([0, *edges], [*edges, len(blocks)]):
                if a == b:
                    continue
                if blocks[a] != block:
                    block, parts, held = blocks[a], [], None
                own = batch.slice(a, b - a)
                rows = _numbers(own["x"]).astype(np.int32), own["label"].to_numpy(), own["vec_id"].to_numpy()
                if not anchor[a]:
                    parts.append(rows)
                    continue
                if held is None:
                    held = [np.concatenate(k) for k in zip(*parts)] if parts else []
                    parts = []
                    if held:  # of rows with one id, the first counts
                        once = np.concatenate([[True], held[2][1:] != held[2][:-1]])
                        held = held if once.all() else [v[once] for v in held]
                if not held:
                    continue
                for k in range(0, b - a, _ANCHORS):
                    q, label, ids = (v[k : k + _ANCHORS] for v in rows)
                    low, high = (_numbers(own[c].slice(k, len(q))) for c in ("low", "high"))
                    i, w, j, score = best_within(q, label, ids, held[0], held[1], held[2], low, high, most, same)
                    yield pa.RecordBatch.from_arrays([pa.array(v) for v in (ids[i], w, held[2][j], score)], ["anchor_id", "window", "vec_id", "score"])

    return find


def _best(points: DataFrame, anchors: DataFrame, blocks: int, most: int, same: bool) -> DataFrame:
    """The ``most`` best of ``points`` for each window of each of ``anchors``: anchor_id, window, vec_id, score, rank."""
    none = F.lit(None).cast("array<long>")
    dims = F.size("x").cast("long") * (1 << 32)  # vectors of different length never meet
    rows = points.select((dims + F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).alias("block"), F.lit(False).alias("anchor"), "vec_id", "label", "x", none.alias("low"), none.alias("high"))
    visits = anchors.select(F.explode(F.sequence(dims, dims + (blocks - 1))).alias("block"), F.lit(True).alias("anchor"), "vec_id", "label", "x", "low", "high")
    dealt = rows.unionByName(visits).repartition(blocks, "block").sortWithinPartitions("block", "anchor", "vec_id", "label", "x")
    found = dealt.mapInArrow(_search(most, same), "anchor_id long, window long, vec_id long, score long")
    order = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", order).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: F.Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, scale: int = 256) -> DataFrame:
    """For the anchors among ``vectors`` (vec_id, embedding, label) and each of their ``positives`` nearest
    rows of the same label, the ``negatives`` nearest rows of other labels that score from ``least`` to
    ``most`` percent of the positive.

    A score is the inner product of the vectors, whose components x first become
    floor(scale x), so that it is exact and the same on every machine; ties go to the
    smaller vec_id. Gives anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score; an anchor without positives, or none with negatives, has no rows.

    A row takes no part if its vec_id, label or vector is null, or the vector is empty,
    holds null or non-finite components, or ones that exceed 2^24 when scaled. Of rows with one
    vec_id the least label and vector count. Vectors of different length never meet.
    Other columns are ignored."""
    x = F.col("embedding")
    usable = (F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & (F.abs(v.cast("double") * scale) <= LARGEST))
    points = written(
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(usable, F.lit(False)))
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("int")).alias("x"), is_anchor.alias("is_anchor")),
        "hard-negative-vectors",
    )
    values = points.agg(F.sum(F.size("x"))).first()[0] or 0
    blocks = max(LEAST_BLOCKS, -(-values // BLOCK_VALUES))
    anchors = points.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("own")).select("vec_id", "own.label", "own.x")
    points = points.drop("is_anchor")

    whole = [F.array(F.lit(v)).alias(k) for k, v in (("low", -(1 << 62)), ("high", 1 << 62))]
    near = _best(points, anchors.select("*", *whole), blocks, positives, same=True)
    near = written(near.select(F.col("anchor_id"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), "rank"), "hard-negative-positives")

    # least s <= 100 n <= most s in whole numbers n; where s is negative, none fits.
    hundredth = F.col("positive_score").cast("decimal(20,0)") / F.lit(100).cast("decimal(3,0)")
    low, high = F.ceil(least * hundredth), F.floor(most * hundredth)
    windows = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", low.cast("long").alias("low"), high.cast("long").alias("high")))).alias("w"))
    # Every anchor brings as many windows; those that it has no positives for are empty.
    padded = lambda part, empty: F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda k: F.coalesce(F.get(F.col("w")[part], k), F.lit(empty).cast("long"))).alias(part)
    asked = anchors.join(windows.withColumnRenamed("anchor_id", "vec_id"), "vec_id").select("vec_id", "label", "x", padded("low", 1), padded("high", 0))
    far = _best(points, asked, blocks, negatives, same=False)
    return near.withColumn("window", F.col("rank") - 1).drop("rank").join(far, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
