"""Toxic text found by comparing how well two dictionaries compress it.

One zstandard dictionary holds what recurs in toxic documents, the other what
recurs in ordinary ones. A window of words that the first compresses better than
the second speaks of things that only toxic documents repeat. Words are written
as fixed-length codes, so that a known word saves the same whatever its length;
a second code for the first letters lets unseen endings of a known stem match.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattspark.llm.arrays import flat_text, mix, slices, span_hashes, word_spans

#: Words in a window.
WINDOW = 32
#: Bytes of a word that make up its stem.
STEM = 5
#: Standard deviations by which a class must use a code more often than the other class does, and the
#: fewest and the least share of its documents that hold it, for the code to enter its dictionary.
DEVIATIONS, DOCUMENTS, SHARE = 6.0, 3, 0.005
#: Times as often as the other class it must use it: in many documents, any small difference is beyond chance,
#: such as that of the classes' languages.
TIMES = 3.0


def _codes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two codes for each word of all texts, and the len+1 offsets of the texts' words."""
    lower, starts, ends, upto = word_spans(data, bounds)
    whole = span_hashes(lower, starts, ends)
    stem = span_hashes(lower, starts, np.minimum(ends, starts + STEM)) ^ np.uint64(1)
    return np.stack([whole, stem], 1), upto


def _content(own: tuple[np.ndarray, np.ndarray], n: int, other: tuple[np.ndarray, np.ndarray], others: int) -> bytes:
    """The codes that recur in a class and much less in the other one, most frequent last, where
    references to them are shortest. What both classes say costs the same without a dictionary."""
    codes, documents = own
    at = np.searchsorted(other[0], codes)
    there = np.append(other[0], 0)[at] == codes
    usual = (np.where(there, np.append(other[1], 0)[at], 0) + 1) / (others + 2)
    beyond = documents / max(n, 1) - usual
    kept = (documents >= TIMES * usual * n) & (beyond >= DEVIATIONS * np.sqrt(usual * (1 - usual) / max(n, 1))) & (documents >= max(DOCUMENTS, SHARE * n))
    return codes[kept][np.argsort(documents[kept], kind="stable")].tobytes()


@dataclass
class ToxicityModel:
    """Both dictionaries and the calibration of the largest difference in a text."""

    toxic: bytes
    ordinary: bytes
    slope: float = 1.0
    middle: float = 0.0
    _press: list | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_press": None}

    def differences(self, texts: pa.Array) -> np.ndarray:
        """The most bytes by which the toxic dictionary beats the ordinary one in a window of
        each text; 0 without words."""
        if self._press is None:
            self._press = []
            for content in (self.ordinary, self.toxic):
                known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(content) >= 8 else None
                self._press.append(zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False, write_dict_id=False).compress)
        ordinary, toxic = self._press
        data, bounds = flat_text(texts)
        most = np.zeros(len(bounds) - 1)
        for a, b in slices(bounds):
            codes, upto = _codes(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a])
            raw, width = memoryview(codes.tobytes()), 16
            for row, first, last in zip(range(a, b), upto[:-1].tolist(), upto[1:].tolist()):
                most[row] = max((len(ordinary(w)) - len(toxic(w)) for w in (raw[width * k : width * min(last, k + WINDOW)] for k in range(first, last, WINDOW))), default=0)
        return most

    def score(self, texts: pa.Array) -> pa.Array:
        """How likely each text is toxic, from 0 to 1."""
        return pa.array(1 / (1 + np.exp(-np.clip(self.slope * (self.differences(texts) - self.middle), -30, 30))))


def _document_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each code with the number of texts that hold it, but at most the number of different
    words before it, so that copies and shared passages count little."""
    data, bounds = flat_text(pa.array(texts, pa.string()))
    codes, places = [np.zeros(0, np.uint64)], [np.zeros((0, 2), np.uint64)]
    for a, b in slices(bounds):
        found, upto = _codes(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a])
        codes += [np.unique(found[x:y]) for x, y in zip(upto[:-1], upto[1:])]
        before = np.concatenate([[np.uint64(0)], found[:-1, 0]])[: len(found)]
        places.append(np.concatenate([np.stack([c, mix(c ^ mix(before))], 1) for c in found.T]))
    codes, documents = np.unique(np.concatenate(codes), return_counts=True)
    places = np.concatenate(places)
    _, first = np.unique(places[:, 1], return_index=True)
    return codes, np.minimum(documents, np.bincount(np.searchsorted(codes, places[first, 0]), minlength=len(codes)))


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and middle of a slightly damped logistic curve through (x, y)."""
    a, b = 0.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30)))
        w = p * (1 - p) + 1e-9
        gradient = np.array([np.sum((p - y) * x) + 0.01 * a, np.sum(p - y) + 0.01 * b])
        curve = np.array([[np.sum(w * x * x) + 0.01, np.sum(w * x)], [np.sum(w * x), np.sum(w) + 0.01]])
        step = np.linalg.solve(curve, gradient)
        a, b = a - np.clip(step[0], -1, 1), b - np.clip(step[1], -5, 5)
    a = max(a, 1e-3)  # a better match with toxic text never lowers the score
    return float(a), float(-b / a)


def held_out(doc_id) -> F.Column:
    """Whether a document is kept for testing: a quarter, by a hash of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = 4000) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic 0/1) of ``docs`` (doc_id, text).

    The fit uses the whole texts of at most ``most`` documents of either class, drawn
    by a hash of their id among those that aren't held out. Two thirds of them make the dictionaries, the others the calibration.
    Null labels and ids are ignored, a document labelled twice counts as toxic if
    either label says so, and without examples every score is the same."""
    own = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where(~held_out("doc_id"))
    order = F.xxhash64("doc_id", F.lit(1))
    drawn = own.where("toxic = 1").orderBy(order).limit(most).unionByName(own.where("toxic = 0").orderBy(order).limit(most))
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    rows = rows.select("text", "toxic", (F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(3)) == 0).alias("calibrate")).toPandas().sort_values("text")
    parts = [rows.text[(rows.toxic == k) & ~rows.calibrate].tolist() for k in (0, 1)]
    ordinary, toxic = map(_document_counts, parts)
    n = [len(x) for x in parts]
    model = ToxicityModel(_content(toxic, n[1], ordinary, n[0]), _content(ordinary, n[0], toxic, n[1]))
    test = rows[rows.calibrate]
    if test.toxic.nunique() == 2:
        model.slope, model.middle = _calibrate(model.differences(pa.array(test.text, pa.string())), test.toxic.to_numpy(float))
    else:
        model.middle = 8.0  # about two codes that only the toxic dictionary knows
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """Add score (0 to 1) and predicted (1 from ``threshold`` on) from the whole text of ``docs``.

    A null or empty text scores as one without toxic words. Columns of these
    names are replaced."""
    return docs.drop("score", "predicted").withColumn("score", F.arrow_udf(model.score, "double")("text")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
