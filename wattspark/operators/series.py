"""Whole series from the sorted rows of a partition, for fitting many of them at once."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Ship this module's code with each task, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def series_starts(rows: pa.Table, keys: list[str]) -> list[int]:
    """Where the series begin in ``rows`` that are sorted by ``keys``."""
    changed = np.zeros(max(len(rows) - 1, 0), bool)
    for k in keys:
        codes = rows[k].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        changed |= codes[1:] != codes[:-1]
    return [0, *(np.flatnonzero(changed) + 1).tolist()]


def whole_series(batches: Iterator[pa.RecordBatch], keys: list[str], most_series: int,
                 most_rows: int) -> Iterator[tuple[pa.Table, list[int]]]:
    """Rows with the starts of the series in them and their end, in groups of so many series and,
    unless a single one has more, so many rows. The ``batches`` are sorted by ``keys``."""

    def groups(rows: pa.Table, starts: list[int]) -> Iterator[tuple[pa.Table, list[int]]]:
        while len(starts) > 1:
            some = 1
            while some < min(most_series, len(starts) - 1) and starts[some + 1] - starts[0] <= most_rows:
                some += 1
            yield rows.slice(starts[0], starts[some] - starts[0]), [s - starts[0] for s in starts[: some + 1]]
            starts = starts[some:]

    waiting = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) < most_rows:
            continue
        rows = pa.Table.from_batches(waiting)
        starts = series_starts(rows, keys)
        yield from groups(rows, starts)
        waiting = rows.slice(starts[-1]).to_batches()  # this series may go on
    if waiting:
        rows = pa.Table.from_batches(waiting)
        if len(rows):
            yield from groups(rows, [*series_starts(rows, keys), len(rows)])
