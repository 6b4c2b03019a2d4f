"""Words of whole Arrow string columns as 64-bit codes, computed with numpy.

Words are runs of bytes other than space and the control characters 9 to 13.  Equal
words have equal codes everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are turned into codes together; bounds the memory of a step.
GROUP_BYTES = 2_000_000

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


def _power_table(size: int) -> np.ndarray:
    global _powers
    if len(_powers) < size:
        steps = np.full(max(size, 1024), _BASE)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
    return _powers


def mix(codes: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit codes that spreads close values."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def find_words(data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each word in ``data`` (bytes of texts laid end to end), and its code."""
    inside = ~SEPARATOR[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begun = text_starts[text_starts < len(data)]
    first[begun] = inside[begun]
    starts = np.flatnonzero(first)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    spans = np.diff(np.append(starts, len(data)))
    offsets = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    values = (data[starts[0]:].astype(np.uint64) + np.uint64(1)) * inside[starts[0]:]
    values *= _power_table(int(spans.max()))[offsets]
    return starts, mix(np.add.reduceat(values, starts - starts[0]))


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column laid end to end, and the offset at which each row starts (and the last ends)."""
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def _slices(data: np.ndarray) -> Iterator[np.ndarray]:
    """A long text in parts of about GROUP_BYTES that end at a separator."""
    while len(data) > GROUP_BYTES:
        rest = SEPARATOR[data[GROUP_BYTES:]]
        end = GROUP_BYTES + int(rest.argmax()) if rest.any() else len(data)
        yield data[:end]
        data = data[end:]
    yield data


def word_codes(column: pa.Array, lower: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Groups of consecutive rows: (first row, bounds, codes).

    Row ``first + i`` has the words ``codes[bounds[i]:bounds[i + 1]]``.  Null and empty texts
    have none.  With ``lower``, A-Z count as a-z.
    """
    data, offsets = string_bytes(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + GROUP_BYTES, "right")) - 1)
        part = data[offsets[row]:offsets[end]]
        if lower:
            part = LOWER[part]
        if end == row + 1 and len(part) > GROUP_BYTES:
            codes = np.concatenate([find_words(p, np.zeros(1, np.int64))[1] for p in _slices(part)])
            bounds = np.array([0, len(codes)])
        else:
            own = offsets[row:end + 1] - offsets[row]
            starts, codes = find_words(part, own[:-1])
            bounds = np.searchsorted(starts, own)
        yield row, bounds, codes
        row = end
