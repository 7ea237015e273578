"""Text columns as flat numpy arrays inside a task.

An Arrow string column is one byte array plus row offsets. Working on those
directly keeps the cost per character to a few vector passes, with no Python
object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = (1 << 20) - 1

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the len+1 offsets between them; a null counts as empty."""
    pa.default_memory_pool().release_unused()  # of earlier batches; an executor's workers share its memory
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(bounds: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``size`` bytes, or of one longer row."""
    row, rows = 0, len(bounds) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        yield row, end
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)


def _power(kind: str, factor: np.uint64, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        table = np.full(1 << max(16, int(n - 1).bit_length()), factor, np.uint64)
        table[0] = 1
        _powers[kind] = np.multiply.accumulate(table)
    return _powers[kind]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each span, the same wherever it stands.

    One running sum of byte codes times powers of an odd number serves all
    spans: a span's sum, divided by the power at its start, depends on its own
    bytes only."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power("up", _ODD, len(data) + 1)[: len(data)], out=total[1:])
    own = (total[ends] - total[starts]) * _power("down", _INVERSE, len(data) + 1)[starts]
    return mix(own + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


_WORD = np.zeros(256, bool)
_WORD[0x80:] = True
for _range in (b"09", b"AZ", b"az"):
    _WORD[_range[0] : _range[1] + 1] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def word_spans(data: np.ndarray, bounds: np.ndarray, letters: np.ndarray = _WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes with A-Z as a-z, starts and ends of the words of all texts in order, and the
    len+1 offsets of the texts' words.

    A word is a run of bytes that ``letters`` marks, by default ASCII letters and
    digits and any character beyond ASCII."""
    inside = letters[data]
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    start[edges] |= inside[edges]
    end[edges - 1] |= inside[edges - 1]
    starts = np.flatnonzero(start)
    return _LOWER[data], starts, np.flatnonzero(end) + 1, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and the len+1 offsets of the texts' words."""
    lower, starts, ends, upto = word_spans(data, bounds)
    return span_hashes(lower, starts, ends), upto


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start+1, ... for each start, counts long, one after another."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


def binaries(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow binary column of the parts of ``data`` between ``bounds`` (counted in elements)."""
    offsets = pa.py_buffer(np.ascontiguousarray(bounds * data.itemsize, np.int64))
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())
