"""Vectorised byte and word hashing over Arrow text columns.

Every function works on the UTF-8 bytes of many texts at once, so a task spends its
time in array operations instead of a loop over words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SEED = np.random.default_rng(20240229)
_BYTE = _SEED.integers(1, 2 ** 64, 256, dtype=np.uint64)
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 2 ** 64)
_GRAM = _SEED.integers(1, 2 ** 64, 64, dtype=np.uint64) | np.uint64(1)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _table(is_separator) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint8)
    codes[65:91] += 32
    codes[0] = 255  # in no UTF-8 text; code 0 is for separators alone
    codes[[b for b in range(256) if is_separator(b)]] = 0
    return codes


#: Letters, digits and everything beyond ASCII make words; A-Z count as a-z.
ALPHANUMERIC = _table(lambda b: b < 48 or 58 <= b < 65 or 91 <= b < 97 or 123 <= b < 128)
#: Everything but ASCII white space makes words; A-Z count as a-z.
NON_SPACE = _table(lambda b: b == 32 or 9 <= b <= 13)


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all rows end to end, and the offset of each row plus the end; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, most: int = 1 << 20, rows: int = 1 << 20):
    """Row ranges (first, last + 1) of at most ``rows`` rows and ``most`` bytes each, or one longer row."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        last = min(last, first + rows, n)
        yield first, last
        first = last


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _power(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(n + n // 4, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running hash from which ``span_hash`` gets the hash of any span of bytes."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _power(len(data) + 1)[0][:len(data)], out=out[1:])
    return out


def span_hash(prefix: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """64-bit hashes of the spans; equal bytes have equal hashes wherever they stand."""
    return mixed((prefix[ends] - prefix[starts]) * _power(len(prefix))[1][:len(prefix)][starts])


def words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = ALPHANUMERIC
          ) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in reading order, and each row's first word index plus the end."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    code = table[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = code != 0
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    return span_hash(prefix_hash(code), starts, ends), np.searchsorted(starts, offsets)


def column_words(column: pa.Array, table: np.ndarray = ALPHANUMERIC) -> tuple[np.ndarray, np.ndarray]:
    """As ``words``, for a column of any size: little more than its hashes is held at a time."""
    parts = [words(*utf8(column.slice(a, b - a)), table) for a, b in slices(utf8(column)[1])]
    counts = [np.diff(first) for _, first in parts]
    return (np.concatenate([np.zeros(0, np.uint64), *(hashes for hashes, _ in parts)]),
            np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *counts]))]))


def shingles(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``n`` words of each row, and each row's first run plus the end.

    A row of fewer than ``n`` words, but not none, is one run.
    """
    count = np.diff(first)
    runs = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    out_first = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(out_first[-1]) + np.repeat(first[:-1] - out_first[:-1], runs)
    left = np.repeat(np.minimum(count, n), runs)
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    short = left < n
    for j in range(n):
        part = padded[at + j] * _GRAM[j]
        if short.any():
            part[short & (left <= j)] = 0
        total += part
    return mixed(total), out_first
