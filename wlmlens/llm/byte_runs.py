"""Words of whole Arrow columns as numpy arrays, without a Python object for each word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once; a longer text is one slice of its own.
SLICE = 1 << 19

_RNG = np.random.Generator(np.random.PCG64(7))
#: A random odd weight for each byte value, and the factor between neighbouring places.
_WEIGHTS = _RNG.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def text_slices(texts: pa.Array, most: int = SLICE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into runs of rows: the first row, the joined UTF-8 bytes, and where each row starts.

    The starts have one more entry, the end of the last row.  NULL counts as empty.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + most, side="right")) - 1)
        yield row, held[ends[row] : ends[last]], ends[row : last + 1] - ends[row]
        row = last


def find_runs(inside: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True; no run crosses the start of a row."""
    if not len(inside):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    fresh = np.zeros(len(inside) + 1, bool)
    fresh[rows] = True
    begins = inside & (fresh[:-1] | np.r_[True, ~inside[:-1]])
    stops = inside & (fresh[1:] | np.r_[~inside[1:], True])
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


def flat_places(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of some runs, one run after the other, and where each run begins among them."""
    first = np.cumsum(lengths) - lengths
    total = int(lengths.sum())
    small = np.int32 if total + int(starts[-1:].sum()) < 1 << 31 else np.int64
    return np.repeat((starts - first).astype(small), lengths) + np.arange(total, dtype=small), first


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``data[start:end]``, alike in all processes."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    places, first = flat_places(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _FACTOR))
    values = powers[places - np.repeat(starts.astype(places.dtype), lengths)]
    values *= _WEIGHTS[data[places]]
    return np.add.reduceat(values, first)


def run_texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The runs as an Arrow column of strings."""
    lengths = ends - starts
    places, _ = flat_places(starts, lengths)
    offsets = np.r_[0, np.cumsum(lengths)].astype(np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[places]))
