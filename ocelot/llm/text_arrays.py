"""Whole columns of text as numpy arrays: bytes, words and their hashes.

Words are maximal runs of bytes other than space and the control characters
9 to 13; A-Z are lower-cased, nothing else changes. A null text is empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


class Chunk(NamedTuple):
    """Rows first..last of a column: their bytes, and where each row begins (one more offset than rows)."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def chunks(column: pa.Array, limit: int = 1 << 22) -> Iterator[Chunk]:
    """The column in runs of whole rows of about ``limit`` bytes, so that work arrays stay small."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    kind = pa.large_binary()
    column = column.cast(kind).fill_null(b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Chunk(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``data``; equal bytes give equal hashes wherever they stand."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
    return mix((sums[end] - sums[start]) * powers(INVERSE, len(data) + 1)[start] + (end - start).astype(np.uint64))


def words(chunk: Chunk, between: np.ndarray = SPACE) -> Words:
    """The words of a chunk; ``between`` marks the bytes that separate them."""
    text = ~between[chunk.data]
    begins, ends = text.copy(), text.copy()
    begins[1:] &= ~text[:-1]
    ends[:-1] &= ~text[1:]
    filled = chunk.offsets[1:] > chunk.offsets[:-1]
    at = chunk.offsets[:-1][filled]
    begins[at] = text[at]
    at = chunk.offsets[1:][filled] - 1
    ends[at] = text[at]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    row = np.searchsorted(chunk.offsets, start, "right") - 1
    return Words(row, start, end, span_hashes(LOWER[chunk.data], start, end))


def shingles(found: Words, rows: int, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each row as sorted hashes, and where each row's begin.

    A shingle is ``size`` words in a row; a text of fewer words is one shingle
    as a whole, and a text without words has none.
    """
    h, n = found.hash, len(found.hash)
    bounds = np.searchsorted(found.row, np.arange(rows + 1))
    total = np.zeros(n, np.uint64)
    for k, factor in enumerate(powers(0xD6E8FEB86659FD93, size + 1)[1:]):
        total[: n - k] += h[k:] * factor
    total = mix(total)
    parts, sizes = [], np.zeros(rows + 1, np.int64)
    for r in range(rows):
        a, b = bounds[r], bounds[r + 1]
        if b - a >= size:
            own = np.sort(total[a : b - size + 1])
            own = own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif b > a:
            own = mix(np.sum(h[a:b] * powers(0xD6E8FEB86659FD93, size + 1)[1 : b - a + 1], dtype=np.uint64, keepdims=True) + np.uint64(b - a))
        else:
            continue
        parts.append(own)
        sizes[r + 1] = len(own)
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64), np.cumsum(sizes)
