"""Words of whole texts as numpy arrays, for Arrow batches of UTF-8 text.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. UTF-8 keeps those six bytes for themselves, so words
can be cut without decoding. All functions work on a chunk: the bytes of some
consecutive rows and the offset at which each row starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240501)).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def text_chunks(texts: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of runs of rows with about ``limit`` bytes.

    A null text counts as empty. A row is never split, so one longer than
    ``limit`` makes a chunk of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, at, raw = texts.buffers()
    offsets = np.frombuffer(at, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def word_spans(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the first word number of each row
    (one more entry than rows). ``space`` says which bytes separate words."""
    n = len(data)
    blank = space[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before = np.ones(n, bool)
    before[1:] = blank[:-1]
    starts = np.flatnonzero(~blank & (before | edge[:n]))
    after = np.ones(n, bool)
    after[:-1] = blank[1:]
    ends = np.flatnonzero(~blank & (after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xA0761D6478BD642F)
    x ^= x >> np.uint64(32)
    return x


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte span. ``lower`` treats A-Z as a-z."""
    n = len(data) + 1
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(max(n, (1 << 20) + 1), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    codes = _BYTE_CODES[_LOWER] if lower else _BYTE_CODES
    total = np.zeros(n, np.uint64)
    np.cumsum(codes[data] * _powers[0][:n - 1], out=total[1:])
    return mix((total[ends] - total[starts]) * _powers[1][starts])


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each of the runs, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


_PLACES = np.array([pow(0xC2B2AE3D27D4EB4F, i + 1, 2**64) for i in range(64)], np.uint64)


def window_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """A hash of each run of ``k`` consecutive word hashes, rows not regarded."""
    n = max(0, len(words) - k + 1)
    total = np.zeros(n, np.uint64)
    for i in range(k):
        total += words[i:i + n] * _PLACES[i]
    return mix(total)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, k: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``k``-word shingles of each row, ascending, and row offsets.

    A-Z count as a-z. A row with fewer than ``k`` words has its whole word
    sequence as its only shingle; one without words has none.
    """
    starts, ends, first = word_spans(data, offsets)
    words = span_hashes(data, starts, ends, lower=True)
    n = np.diff(first)
    counts = np.where(n >= k, n - k + 1, np.minimum(n, 1))
    at = np.concatenate([[0], np.cumsum(counts)])
    values = np.zeros(at[-1], np.uint64)
    full = n >= k
    inside = np.repeat(full, counts)
    values[inside] = window_hashes(words, k)[ragged(first[:-1][full], counts[full])]
    for size in range(1, k):
        rows = np.flatnonzero(n == size)
        total = np.full(len(rows), size, np.uint64)
        for i in range(size):
            total += words[first[rows] + i] * _PLACES[i]
        values[at[rows]] = mix(total)
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[at[:-1][counts > 0]] = True
    return values[new], np.concatenate([[0], np.cumsum(new)])[at]
