"""Text quality learnt from statistics of whole documents.

Random Fourier features stand for a Gaussian kernel over the statistics: the
product of two documents' features is about the kernel's value, so a linear fit on
them is a fit with the kernel. Its normal equations are sums over documents. Every
partition adds up its own, and only the sums, of fixed size, meet on the driver.
An isotonic curve through the scores of other labelled documents makes them
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattspark.llm.arrays import flat_text, mix, slices, span_hashes, word_spans
from wattspark.llm.staging import written

#: Steps into which raw scores are sorted for the calibration.
_STEPS = 1000
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _marked(*kinds: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(b"".join(kinds))] = True
    return table


_UPPER, _LOWER, _DIGITS = (bytes(range(ord(a), ord(b) + 1)) for a, b in ("AZ", "az", "09"))
_USUAL = b".,;:'\"()-"
_FEW = b"!?"
_SYMBOLS = bytes(k for k in range(33, 127) if k not in _UPPER + _LOWER + _DIGITS + _USUAL + _FEW)
#: Kinds of bytes of which each text's share is a statistic.
_KINDS = [_marked(k) for k in (_UPPER, _LOWER, _DIGITS, _USUAL, _FEW, _SYMBOLS, b" \t", b"\n\r")]
_NOT_SPACE = ~_marked(b" \t\n\r\x0b\x0c")
#: Statistics of a text.
N_STATISTICS = len(_KINDS) + 9


def _repeats(hashes: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``n`` texts its number of different hashes, and how often two random ones are the same."""
    keys = np.sort((rows.astype(np.uint64) << np.uint64(42)) | (hashes >> np.uint64(22)))
    first = np.flatnonzero(np.concatenate([keys[:1] == keys[:1], keys[1:] != keys[:-1]]))
    counts, own = np.diff(np.append(first, len(keys))).astype(float), (keys[first] >> np.uint64(42)).astype(np.int64)
    total = np.bincount(own, counts, n)
    return np.bincount(own, minlength=n), np.bincount(own, counts**2, n) / np.maximum(total, 1) ** 2


def statistics(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of statistics for each text: its length, shares of kinds of characters, word lengths and repetition."""
    n, size = len(bounds) - 1, np.maximum(np.diff(bounds), 1)
    columns = [np.diff(np.concatenate([[0], np.cumsum(kind[data])])[bounds]) / size for kind in _KINDS]
    _, starts, ends, upto = word_spans(data, bounds, _NOT_SPACE)
    words, rows = np.diff(upto), np.repeat(np.arange(n), np.diff(upto))
    hashes, lengths, many = span_hashes(data, starts, ends), np.minimum(ends - starts, 100).astype(float), np.maximum(words, 1)
    mean = np.bincount(rows, lengths, n) / many
    columns += [np.log1p(words), mean, np.sqrt(np.maximum(np.bincount(rows, lengths**2, n) / many - mean**2, 0))]
    for back in (1, 2):  # the same word again, next or next but one
        again = (hashes[back:] == hashes[:-back]) & (rows[back:] == rows[:-back])
        columns.append(np.bincount(rows[back:][again], minlength=n) / many)
    different, alike = _repeats(hashes, rows, n)
    inside = rows[2:] == rows[:-2]
    runs = mix(mix(hashes[:-2] * _SPREAD + hashes[1:-1]) * _SPREAD + hashes[2:])[inside]
    different_runs, _ = _repeats(runs, rows[2:][inside], n)
    columns += [different / many, np.sqrt(alike), different_runs / np.maximum(words - 2, 1), np.diff(np.concatenate([[0], np.cumsum(data == 46)])[bounds]) / many]
    return np.stack(columns, 1)


def _statistics_of(texts: pa.Array) -> np.ndarray:
    data, bounds = flat_text(texts)
    found = [statistics(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a]) for a, b in slices(bounds)]
    return np.concatenate([np.zeros((0, N_STATISTICS)), *found])


def _lists(x: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], pa.array(x.reshape(-1)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)


def isotonic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Middles and means of the rising steps that fit (x, y) best, x in order."""
    steps: list[list[float]] = []
    for a, b, w in zip(x.tolist(), y.tolist(), weight.tolist()):
        steps.append([a * w, b * w, w])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            last = steps.pop()
            steps[-1] = [p + q for p, q in zip(steps[-1], last)]
    found = np.array(steps).reshape(-1, 3)
    return found[:, 0] / found[:, 2], found[:, 1] / found[:, 2]


@dataclass
class QualityModel:
    """Scaling of the statistics, random waves, their weights, and the calibration curve."""

    mean: np.ndarray
    spread: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def features(self, x: np.ndarray) -> np.ndarray:
        """A constant and the random Fourier features of rows of statistics."""
        x = np.clip((x - self.mean) / self.spread, -5, 5)
        return np.concatenate([np.ones((len(x), 1)), np.sqrt(2 / len(self.phases)) * np.cos(x @ self.waves + self.phases)], 1)

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """How likely texts with these statistics are good, from 0 to 1."""
        return np.clip(np.interp(self.raw(x), *self.curve), 0.0, 1.0)


def _normal_equations(rows: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Sums over ``rows`` (x, y) of the products of their features with each other and with y."""
    size = len(model.phases) + 1

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            f = model.features(_matrix(batch["x"]))
            total += f.T @ np.concatenate([f, batch["y"].to_numpy()[:, None]], 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), _lists(total)], ["k", "sums"])

    def summed(part: pa.Table) -> pa.Table:
        sums = part["sums"].combine_chunks().flatten().to_numpy().reshape(-1, size + 1)
        return pa.table({"k": part["k"][:1], "sums": _lists(sums.sum(0)[None])})

    found = rows.select("x", "y").mapInArrow(partial, "k long, sums array<double>").groupBy("k").applyInArrow(summed, "k long, sums array<double>")
    total = np.zeros((size, size + 1))
    for k, sums in found.collect():  # as many rows as there are features
        total[k] = sums
    return total[:, :-1], total[:, -1]


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the statistics of the whole text to ``docs`` (text); a null text has those of an empty one."""
    return docs.withColumn("statistics", F.arrow_udf(lambda texts: _lists(_statistics_of(texts)), "array<double>")("text"))


def fit_quality(docs: DataFrame, labels: DataFrame, features: int = 300, width: float = 5.0, ridge: float = 1e-3, seed: int = 0) -> QualityModel:
    """Learn from all ``labels`` (doc_id, quality 0/1) of ``docs`` (doc_id, statistics).

    ``width`` is the kernel's standard deviation, in those of the statistics. A quarter of the
    labelled documents, by a hash of their id, is kept for the calibration. Null labels
    and ids are ignored, and a document labelled twice counts with the mean. Without
    labelled documents every score is 0.5."""
    own = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.avg("quality").alias("y"))
    rows = written(docs.join(own, "doc_id").select((F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).alias("calibrate"), "y", F.col("statistics").alias("x")), "quality-examples")
    scale = rows.agg(*[f(F.col("x")[k]) for f in (F.avg, F.stddev_pop) for k in range(N_STATISTICS)]).first()
    mean, spread = (np.array([v or 0.0 for v in part]) for part in (scale[:N_STATISTICS], scale[N_STATISTICS:]))
    draw = np.random.default_rng(seed)
    model = QualityModel(
        mean, np.where(spread > 1e-9, spread, 1.0), draw.normal(size=(N_STATISTICS, features)) / width, draw.uniform(0, 2 * np.pi, features), np.zeros(features + 1), (np.zeros(1), np.full(1, 0.5))
    )
    products, target = _normal_equations(rows.where("not calibrate"), model)
    model.weights = np.linalg.solve(products + ridge * max(products[0, 0], 1.0) * np.eye(features + 1) / features, target)

    raw = F.arrow_udf(lambda x: pa.array(np.clip(np.rint(model.raw(_matrix(x)) * _STEPS), -_STEPS, 2 * _STEPS).astype(np.int64)), "long")("x")
    steps = rows.where("calibrate").select(raw.alias("step"), "y").groupBy("step").agg(F.avg("y").alias("y"), F.count("*").alias("n")).orderBy("step").toPandas()  # 3001 rows at most
    if len(steps):
        model.curve = isotonic(steps["step"].to_numpy(float) / _STEPS, steps["y"].to_numpy(float), steps["n"].to_numpy(float))
    return model


def with_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """Add score (0 to 1) and predicted (1 from ``threshold`` on) to ``docs`` (statistics).

    Columns of these names are replaced; repeated rows score alike, and no rows give
    no rows."""
    score = F.arrow_udf(lambda x: pa.array(model.score(_matrix(x))), "double")("statistics")
    return docs.drop("score", "predicted").withColumn("score", score).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
