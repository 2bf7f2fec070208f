"""Split and hash the words of whole Arrow text columns with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return; in UTF-8 these bytes never occur inside another character. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

_random = np.random.default_rng(20240229)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PLACE = _random.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit codes so that every output bit depends on every input bit."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    powers = np.full(max(n, 1), _BASE, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


@dataclass
class Words:
    """The words of some consecutive rows: byte ranges in ``data`` and the row of each word.

    ``first[r]`` to ``first[r + 1]`` are the words of row ``r``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def codes(self) -> np.ndarray:
        """A 64-bit code per word; equal words have equal codes."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        lengths = self.ends - self.starts
        at = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        letters = _BYTE_CODES[self.data[~SPACE[self.data]]]
        place = np.arange(len(letters)) - np.repeat(at, lengths)
        return mix(np.add.reduceat(letters * _powers(int(lengths.max()))[place], at))

    def prefix_codes(self, length: int) -> np.ndarray:
        """A code for each word's first ``length`` bytes (all of a shorter word)."""
        total = np.zeros(len(self.starts), np.uint64)
        for k, power in enumerate(_powers(length)):
            at = self.starts + k
            inside = at < self.ends
            total[inside] += _BYTE_CODES[self.data[at[inside]]] * power
        return mix(total + np.uint64(length))

    def windows(self, codes: np.ndarray, width: int, whole_short: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all runs of ``width`` words within a row, and the first word of each run.

        With ``whole_short``, a row of fewer words gives one run made of all its words.
        """
        counts = np.diff(self.first)
        end = np.repeat(self.first[1:], counts)
        at = np.arange(len(codes))
        total = np.zeros(len(codes), np.uint64)
        for k in range(width):
            inside = np.flatnonzero(at + k < end)
            total[inside] += codes[inside + k] * _PLACE[k]
        keep = at + width <= end
        if whole_short:
            short = self.first[:-1][(counts > 0) & (counts < width)]
            keep[short] = True
        return mix(total[keep]), at[keep]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its rows; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if column.buffers()[2] is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = SPACE) -> Words:
    """The words of all rows; a row's end also ends its last word."""
    inner = ~space[data]
    before = np.concatenate(([False], inner[:-1])) if len(data) else inner.copy()
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    before[cuts] = False
    starts = np.flatnonzero(inner & ~before)
    after = np.concatenate((inner[1:], [False])) if len(data) else inner.copy()
    after[cuts[cuts > 0] - 1] = False
    ends = np.flatnonzero(inner & ~after) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def blocks(column: pa.Array, max_bytes: int = 1 << 21) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole rows of about ``max_bytes``: (first row, bytes, offsets)."""
    data, offsets = text_bytes(column)
    row, n = 0, len(offsets) - 1
    while row < n:
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield row, data[offsets[row]:offsets[to]], offsets[row:to + 1] - offsets[row]
        row = to


def per_batch(function: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]):
    """Adapt a function of one record batch to ``DataFrame.mapInArrow``; empty batches are skipped."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from function(batch)
    return run
