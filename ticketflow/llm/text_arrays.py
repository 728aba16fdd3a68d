"""Words, shingles and hashes of many texts at once, on whole byte buffers.

Texts arrive as Arrow columns.  Each slice of about a megabyte (or one
longer text) is handled with a few numpy passes over its UTF-8 bytes, so no
Python code runs per word.  White space is ``[\\x20\\x09-\\x0D]`` and only
A-Z are lower-cased, whatever the language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_INVERSES = tuple(pow(m, -1, 1 << 64) for m in _MULTIPLIERS)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambler (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = tuple(mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(m)) for m in _MULTIPLIERS)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, last row + 1, bytes, row offsets)`` of consecutive rows; nulls count as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    start = 0
    while start < n:
        stop = max(int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1, start + 1)
        yield start, stop, data[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start]
        start = stop


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each row's first word (one more at the end)."""
    solid = ~WHITE[data]
    before, after = np.zeros_like(solid), np.zeros_like(solid)
    before[1:], after[:-1] = solid[:-1], solid[1:]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(solid & ~before), np.flatnonzero(solid & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _power_table(multiplier: int, n: int) -> np.ndarray:
    known = _powers.get(multiplier)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), multiplier, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if len(known) <= 8 * SLICE_BYTES:  # tables for a rare, very long text are not kept
            _powers[multiplier] = known
    return known


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, kind: int = 0) -> np.ndarray:
    """A 64-bit hash of each span's bytes; the two kinds are independent of each other."""
    n = len(data)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[kind][data] * _power_table(_MULTIPLIERS[kind], n + 1)[:n], out=total[1:])
    back = _power_table(_INVERSES[kind], n + 1)[starts]
    return mix((total[ends] - total[starts]) * back + (ends - starts).astype(np.uint64))


def shingle_hashes(words: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``k`` words of each row, and where each row's runs begin.

    A row with fewer words than ``k`` has one run: all of its words.
    """
    size = np.diff(first)
    count = np.where(size >= k, size - k + 1, np.minimum(size, 1))
    begin = np.concatenate(([0], np.cumsum(count)))
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], count)
    padded = np.concatenate((words, np.zeros(k, np.uint64)))
    factor = [np.uint64(pow(_MULTIPLIERS[1], j + 1, 1 << 64)) for j in range(k)]
    out = np.zeros(len(at), np.uint64)
    for j in range(k):
        out += padded[at + j] * factor[j]
    short = np.flatnonzero((size < k) & (size > 0))
    if len(short):
        part = size[short].astype(np.uint64)
        for j in range(k - 1):
            inside = j < size[short]
            part[inside] += padded[first[short[inside]] + j] * factor[j]
        out[begin[short]] = part
    return mix(out), begin


def distinct_per_row(hashes: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct hashes in rising order, and where each row's begin."""
    for a, b in zip(begin[:-1].tolist(), begin[1:].tolist(), strict=True):
        if b - a > 1:
            hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[begin[:-1][begin[:-1] < len(hashes)]] = True
    return hashes[new], np.concatenate(([0], np.cumsum(new)))[begin]


def lists(values: np.ndarray, begin: np.ndarray) -> pa.Array:
    """An Arrow column of lists of 64-bit integers."""
    return pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(values.view(np.int64)))
