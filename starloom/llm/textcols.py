"""Vectorised views of text columns inside Arrow batches: words, their places and their 64-bit hashes.

Works on the UTF-8 bytes of a whole batch at once, so a row costs a few numpy passes over its bytes rather than a
Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Bytes hashed at a time; the working arrays take eight times as much.
SEGMENT = 1 << 20
#: Rows are handed out in blocks of about this many bytes of text.
BLOCK = 1 << 21

#: Byte tables: 0 for a separator, else the byte after A-Z became a-z. Bytes from 0x80 up belong to words.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
SPACED_WORDS = _LOWER.copy()
SPACED_WORDS[[32, 9, 10, 11, 12, 13]] = 0
PLAIN_WORDS = _LOWER.copy()
PLAIN_WORDS[[b for b in range(128) if not chr(b).isalnum()]] = 0


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its row offsets (one more than rows); null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    rows = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), rows


def blocks(rows: np.ndarray, size: int = BLOCK) -> Iterator[tuple[int, int]]:
    """Row ranges of about `size` bytes each; a longer row is a range of its own."""
    lo, n = 0, len(rows) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(rows, rows[lo] + size, "right")) - 1)
        yield lo, min(hi, n)
        lo = min(hi, n)


_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) <= n:
        size = max(n + 1, SEGMENT + 1)
        for key, base in (("up", _BASE), ("down", _INVERSE)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[key] = np.cumprod(factors, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can be compared or cut off."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the codes in each span; both ends must not decrease."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        lo = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, lo + SEGMENT, "right")))
        hi = int(ends[j - 1])
        up, down = _power_tables(hi - lo)
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(codes[lo:hi].astype(np.uint64) * up[: hi - lo], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - lo] - sums[starts[i:j] - lo]) * down[starts[i:j] - lo]
        i = j
    return mixed(out)


def words(data: np.ndarray, rows: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of the given rows: byte codes, word starts, word ends (into the codes) and the words before each row."""
    codes = table[data[rows[0] : rows[-1]]]
    rows = rows - rows[0]
    inside = codes != 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = rows[(rows > 0) & (rows < len(codes))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return codes, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, rows)
