"""Embedding columns as numpy rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def usable_rows(vectors: pa.Array) -> list[np.ndarray | None]:
    """Each vector in double precision; None where it is null or holds a null or non-finite component."""
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    ends = np.cumsum(vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    rows = [values[b - n:b] for b, n in zip(ends.tolist(), np.diff(ends, prepend=0).tolist())]
    return [row if valid and np.isfinite(row).all() else None for row, valid in zip(rows, vectors.is_valid().to_pylist())]


def matrix(packed: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stored rows of doubles as one matrix; shorter rows end in zeros."""
    rows = [np.frombuffer(x, np.float64) for x in packed.to_pylist()]
    out = np.zeros((len(rows), max([width or 0, *map(len, rows)])))
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out
