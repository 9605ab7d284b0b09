"""Numbers packed into binary columns, so that millions of them cross a shuffle as a few rows."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa


def pack(parts: np.ndarray, count: int, **arrays: np.ndarray) -> Iterable[tuple[int, dict[str, np.ndarray]]]:
    """The arrays' entries by part (0 .. count - 1), in their order; parts without entries are left out."""
    order = np.argsort(parts.astype(np.int32), kind="stable")
    bounds = np.searchsorted(parts[order], np.arange(count + 1))
    arrays = {name: array[order] for name, array in arrays.items()}
    for part in np.flatnonzero(np.diff(bounds)):
        yield int(part), {name: array[bounds[part] : bounds[part + 1]] for name, array in arrays.items()}


def rows(schema: pa.Schema, found: list[dict]) -> pa.RecordBatch:
    """A batch of packed rows; arrays become binary values."""
    return pa.RecordBatch.from_pylist([{name: value.tobytes() if isinstance(value, np.ndarray) else value for name, value in row.items()} for row in found], schema)


def unpack(column: pa.Array | pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    return [np.frombuffer(value.as_py(), dtype) for value in column]
