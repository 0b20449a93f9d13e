"""Byte-level text helpers that run on Arrow batches inside Spark tasks.

All texts of a batch lie one after the other in one array of UTF-8 bytes, so
words and their hashes come from a few NumPy passes instead of a loop over
words. Work is cut into blocks, so memory follows the block size and the
longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWERED_CODES = _BYTE_CODES[_LOWER]

#: Bytes of words cut at ASCII white space.
SPACED = np.ones(256, bool)
SPACED[[32, *range(9, 14)]] = False
#: Bytes of words made of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each starts (one more entry ends the last).

    A null counts as an empty text.
    """
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    starts = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1]
    starts = starts.astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[starts[0] : starts[-1]], starts - starts[0]


def blocks(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices with at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        _, starts = utf8(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(starts, starts[at] + limit, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (the splitmix64 finish)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words(
    data: np.ndarray, starts: np.ndarray, kind: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of each word, and the first word of each text (plus the total).

    ``kind`` tells for each byte whether it belongs to a word. Words never
    reach from one text into the next.
    """
    if len(data) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(starts), np.int64)
    inside = kind[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = starts[1:-1][(starts[1:-1] > 0) & (starts[1:-1] < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    begin = np.flatnonzero(begins)
    return begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, starts)


def run_hashes(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``values[begin:end]``, wherever it stands."""
    size = len(values)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(values * np.cumprod(np.full(size, _BASE)), out=sums[1:])
    back = np.cumprod(np.full(size + 1, _BASE_INVERSE))
    return mixed((sums[end] - sums[begin]) * back[begin] + (end - begin).astype(np.uint64))


def gapped_hashes(values: np.ndarray) -> np.ndarray:
    """The ``run_hashes`` value of ``values`` without each one of its items."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * np.cumprod(np.full(len(values), _BASE)), out=sums[1:])
    rest = sums[:-1] + (sums[-1] - sums[1:]) * _BASE_INVERSE
    return mixed(rest * _BASE_INVERSE + np.uint64(len(values) - 1))


def word_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, with A to Z taken as a to z."""
    out = np.empty(len(begin), np.uint64)
    at = 0
    while at < len(begin):
        upto = max(at + 1, int(np.searchsorted(end, begin[at] + BLOCK_BYTES, "right")))
        low = begin[at]
        codes = _LOWERED_CODES[data[low : end[upto - 1]]]
        out[at:upto] = run_hashes(codes, begin[at:upto] - low, end[at:upto] - low)
        at = upto
    return out


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` consecutive word hashes."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(count, n, np.uint64)
    for i in range(n):
        out = (out ^ hashes[i : i + count]) * _BASE
        out ^= out >> np.uint64(29)
    return out
