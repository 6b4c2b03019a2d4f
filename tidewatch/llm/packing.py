"""Runs of numbers packed as binary values, so that many of them travel in one row."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Runs of numbers, one after each start, as binary values."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def unpack(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in packed binary values, and the row of each."""
    parts = [np.frombuffer(value.as_buffer(), kind) for value in column]
    return np.concatenate([np.zeros(0, kind), *parts]), np.repeat(np.arange(len(parts)), [len(p) for p in parts])


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys start."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
