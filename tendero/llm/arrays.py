"""Vectorised helpers for whole Arrow batches of text: words, fingerprints and packed arrays.

A batch is handled as one array of UTF-8 bytes with document offsets, so the
cost per character is a few numpy passes and no Python string is made.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are worked on in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 17

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20250701).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)

_WHITE_SPACE = np.zeros(256, dtype=bool)
_WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[ord("A"):ord("Z") + 1] += 32


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets (one more than rows) of a text column; null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if len(column) == 0 or data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches between documents into slices of about ``limit`` bytes, with their text arrays."""
    for batch in batches:
        data, offsets = utf8(batch.column(text))
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, side="right")) - 1)
            high = min(high, batch.num_rows)
            yield (batch.slice(low, high - low), data[offsets[low]:offsets[high]],
                   offsets[low:high + 1] - offsets[low])
            low = high


@functools.lru_cache(maxsize=2)
def _powers(length: int, base: int) -> np.ndarray:
    out = np.full(length, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values ^= values >> np.uint64(32)
        values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


class Fingerprints:
    """64-bit fingerprints of any stretch of a sequence of 64-bit codes, from prefix sums."""

    def __init__(self, codes: np.ndarray):
        size = 1 << max(16, int(len(codes) + 1).bit_length())
        self._inverse = _powers(size, int(_ODD_INVERSE))
        self._sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * _powers(size, int(_ODD))[:len(codes)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts]
                      + (ends - starts).astype(np.uint64))

    def windows(self, length: int) -> np.ndarray:
        """Fingerprints of all stretches of ``length`` codes, by start."""
        count = max(0, len(self._sums) - length)
        codes = self._sums[length:length + count] - self._sums[:count]
        codes *= self._inverse[:count]
        codes += np.uint64(length)
        return _mixed(codes)


def spread(codes: np.ndarray) -> np.ndarray:
    """Deal out values that lie close together, such as minima, over the whole range; one to one."""
    return codes * _ODD


def byte_fingerprints(data: np.ndarray) -> Fingerprints:
    return Fingerprints(_BYTE_CODES[data])


class Words:
    """The white-space separated words of a slice: byte starts and ends, and each document's word range."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        inside = ~_WHITE_SPACE[data]
        filled = offsets[:-1][offsets[1:] > offsets[:-1]]
        before = np.zeros(len(data), dtype=bool)
        before[1:] = inside[:-1]
        before[filled] = False
        after = np.zeros(len(data), dtype=bool)
        after[:-1] = inside[1:]
        after[filled[1:] - 1] = False
        self.data = data
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.bounds)

    def codes(self) -> np.ndarray:
        return byte_fingerprints(self.data).of(self.starts, self.ends)

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """For each word its document's row and its position there."""
        row = np.repeat(np.arange(len(self.counts)), self.counts)
        return row, np.arange(len(self.starts)) - self.bounds[:-1][row]


def repeated(codes: np.ndarray) -> np.ndarray:
    """Mask of the values that occur more than once."""
    out = np.zeros(len(codes), dtype=bool)
    order = np.argsort(codes)
    ordered = codes[order]
    same = np.flatnonzero(ordered[1:] == ordered[:-1])
    out[order[same]] = True
    out[order[same + 1]] = True
    return out


def distinct(codes: np.ndarray) -> np.ndarray:
    """The different values in order."""
    codes = np.sort(codes)
    return codes[np.r_[True, codes[1:] != codes[:-1]]] if len(codes) else codes


def pack(values: np.ndarray) -> bytes:
    """Bytes of an integer array by byte position, so that equal high bytes compress away in a shuffle."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def unpack(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    """Concatenated arrays of a column written with ``pack``."""
    width = np.dtype(kind).itemsize
    parts = [np.frombuffer(x.as_buffer(), dtype=np.uint8).reshape(width, -1).T
             for x in column if x.is_valid and len(x.as_buffer())]
    if not parts:
        return np.zeros(0, dtype=kind)
    return np.ascontiguousarray(np.concatenate(parts)).reshape(-1).view(kind)


def unions(starts: np.ndarray, ends: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or touching spans of the same owner; spans come sorted by owner, then start."""
    if not len(starts):
        return starts, ends, owner
    # Spans of later owners are lifted past all earlier ones, so one running maximum serves all.
    lift = np.cumsum(np.r_[0, owner[1:] != owner[:-1]]) * (int(ends.max()) + 2)
    reach = np.maximum.accumulate(ends + lift)
    first = np.r_[True, (starts + lift)[1:] > reach[:-1]]
    last = np.r_[first[1:], True]
    return starts[first], (reach - lift)[last], owner[first]


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mask of the positions inside any of the spans."""
    steps = np.zeros(length + 1, dtype=np.int32)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:-1]) > 0
