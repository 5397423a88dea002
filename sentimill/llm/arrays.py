"""Arrow text columns as numpy arrays, in slices of bounded size.

Tasks that hash or count over text work on the raw UTF-8 bytes of many rows at
once.  Slices keep the working arrays small whatever the length of the texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

# One random 64-bit number per byte value, and an odd multiplier for positions.
BYTE_KEYS = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
STEP = np.uint64(0x9E3779B97F4A7C15)

# 1 for bytes inside a word: letters, digits, and every byte of a non-ASCII character.
WORD_BYTES = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def slices(batches: Iterable[pa.RecordBatch], column: str,
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into row slices holding at most ``limit`` bytes of
    text in ``column``; a longer single row comes alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes, and where each row starts in them (one entry more
    than rows).  Null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[starts[0]:starts[-1]], starts - starts[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finaliser of a 64-bit hash)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, A-Z lower-cased, and where each row's words
    start.  A word is a run of letters, digits and non-ASCII characters."""
    inside = WORD_BYTES[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    row_starts = starts[:-1][starts[:-1] < len(data)]
    begins[row_starts] = inside[row_starts]  # a word never spans two rows
    at = np.flatnonzero(inside)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    first = np.flatnonzero(begins)
    groups = np.flatnonzero(begins[at])
    lengths = np.diff(np.append(groups, len(at)))
    within = np.arange(len(at)) - np.repeat(groups, lengths)
    powers = np.cumprod(np.full(lengths.max(), STEP))
    sums = np.add.reduceat(BYTE_KEYS[LOWER[data[at]]] * powers[within], groups)
    return mix(sums), np.searchsorted(first, starts)
