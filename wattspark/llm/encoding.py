"""Token ids of whole texts by a byte-level BPE file of the tokenizers library.

Such a tokenizer first splits a text into words, numbers, punctuation and white
space and merges bytes only within them. Its ids are therefore those of the
parts one after another, and each distinct part needs to be encoded only once
per task process.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pandas as pd

from wattspark.llm.arrays import SLICE_BYTES, ranges, slices, span_hashes

#: Distinct parts remembered by a task process, about 40 bytes each.
MEMORY_PARTS = 1_500_000

# Kinds of bytes: anything else, letter, digit, punctuation, apostrophe, space, line end or tab.
_OTHER, _LETTER, _DIGIT, _MARK, _QUOTE, _SPACE, _BREAK = range(7)
_KINDS = np.zeros(256, np.uint8)
_KINDS[33:127] = _MARK
_KINDS[48:58] = _DIGIT
_KINDS[65:91] = _KINDS[97:123] = _LETTER
_KINDS[39], _KINDS[32] = _QUOTE, _SPACE
_KINDS[[9, 10, 13]] = _BREAK

# Pairs of neighbouring kinds between which the pattern of byte-level BPE files always splits.
_SPLITS = np.zeros((7, 7), bool)
for _a in (_LETTER, _DIGIT, _MARK, _QUOTE):
    _SPLITS[_a, [_SPACE, _BREAK]] = True
    _SPLITS[_BREAK, _a] = True
_SPLITS[_LETTER, [_DIGIT, _MARK, _QUOTE]] = _SPLITS[_DIGIT, [_LETTER, _MARK, _QUOTE]] = _SPLITS[_MARK, [_LETTER, _DIGIT]] = True


def part_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where parts begin that can be encoded by themselves; each text begins one."""
    kinds = _KINDS[data]
    lead = (data[:-1] >= 0xC3) & (data[:-1] <= 0xC9)  # U+00C0 to U+027F, all letters but two
    lead &= ~((data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7)))
    kinds[:-1][lead] = _LETTER
    kinds[1:][lead] = _LETTER
    split, edges = np.zeros(len(data), bool), bounds[:-1][bounds[:-1] < len(data)]
    split[1:] = _SPLITS[kinds[:-1], kinds[1:]]
    alone = np.isin(kinds[:-2], (_LETTER, _DIGIT, _MARK, _QUOTE))  # of several line ends the last goes with what follows
    alone[edges[(edges > 0) & (edges <= len(alone))] - 1] = True
    split[2:] &= (kinds[1:-1] != _BREAK) | alone
    split[edges] = True
    return np.flatnonzero(split)


class Encoder:
    """Encodes flat texts as the library does; a special token written out in a text is that token."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.keys, self.at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.first, self.ids, self.used, self.parts = np.zeros(1, np.int64), np.zeros(1 << 16, np.uint32), 0, 0

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        found = [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        end = self.used + int(counts.sum())
        if end > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.zeros(end, np.uint32)])
        self.ids[self.used : end] = np.concatenate(found)
        self.first = np.concatenate([self.first, self.used + np.cumsum(counts)])
        self.used = end
        keys, at = np.concatenate([self.keys, keys]), np.concatenate([self.at, self.parts + np.arange(len(keys))])
        order = np.argsort(keys, kind="stable")
        self.keys, self.at, self.parts = keys[order], at[order], self.parts + len(texts)

    def _starts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where parts begin, but for places inside a special token."""
        starts, raw = part_starts(data, bounds), data.tobytes()
        for token in self.special:
            at = raw.find(token)
            while at >= 0:
                first, end = np.searchsorted(starts, [at, at + len(token)], "right") - [0, 1]
                end += starts[end] < at + len(token)
                if np.searchsorted(bounds, at, "right") == np.searchsorted(bounds, at + len(token), "left"):  # in one text
                    starts = np.delete(starts, slice(first, end))
                at = raw.find(token, at + 1)
        return starts

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Number of each part among those learnt, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.at[at], -1)

    def _encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        starts = self._starts(data, bounds)
        ends = np.append(starts[1:], len(data))
        codes, keys = pd.factorize(span_hashes(data, starts, ends))
        if self.parts + len(keys) > MEMORY_PARTS:
            self._forget()
        numbers = self._find(keys)
        if len(new := np.flatnonzero(numbers < 0)):
            one = np.zeros(len(keys), np.int64)
            one[codes] = np.arange(len(codes))  # any place of each part
            raw = data.tobytes()
            self._learn(keys[new], [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[one[new]].tolist(), ends[one[new]].tolist())])
            numbers = self._find(keys)
        first = self.first[numbers]
        counts = (self.first[numbers + 1] - first)[codes]
        upto = np.concatenate([[0], np.cumsum(counts)])
        return self.ids[ranges(first[codes], counts)], upto[np.searchsorted(starts, bounds)]

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order and the len+1 offsets of the texts' ids.

        A text beyond the slice size is encoded in stretches that begin at a
        space after an ASCII letter, so memory stays bounded by its ids."""
        if len(data) <= SLICE_BYTES or len(bounds) > 2:
            return self._encode(data, bounds)
        stops, at = [0], 0
        while at + SLICE_BYTES < len(data):
            window = data[at + 1 : at + SLICE_BYTES]
            spaces = np.flatnonzero((window[1:] == 32) & (_KINDS[window[:-1]] == _LETTER))
            if not len(spaces):
                break
            at += int(spaces[-1]) + 2
            stops.append(at)
        parts = [self._encode(data[a:b], np.array([0, b - a]))[0] for a, b in zip(stops, [*stops[1:], len(data)])]
        ids = np.concatenate(parts)
        return ids, np.array([0, len(ids)])

    def each(self, data: np.ndarray, bounds: np.ndarray):
        """(first row, ids, offsets of the rows' ids) for slices of bounded size."""
        for a, b in slices(bounds):
            yield a, *self.encode(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a])


@functools.cache
def encoder(path: str) -> Encoder:
    """The task process's encoder for a tokenizer file."""
    return Encoder(path)


def tokenizer_file(path: str | None = None) -> str:
    """The given file, or the byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
