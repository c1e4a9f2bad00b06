"""Vectorised words, word hashes and shingles of Arrow text columns.

Words are runs of anything but ASCII white space (space, tab, line feed, vertical
tab, form feed, carriage return), with A-Z lower-cased. A word is represented by a
64-bit hash computed for all words of a batch at once from the column's UTF-8
buffer, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text hashed at once; a longer single text is hashed on its own.
CHUNK_BYTES = 1 << 18

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def _byte_values(fold_case: bool) -> np.ndarray:
    """A fixed 64-bit value per byte; on request upper-case ASCII letters take their lower-case value."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * _MIX_1
    x = x ^ (x >> np.uint64(27))
    x = x * _MIX_2
    return x ^ (x >> np.uint64(31))


_VALUES = {fold_case: _byte_values(fold_case) for fold_case in (True, False)}
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for ``n`` positions."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def utf8_column(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's start offset, with nulls as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if n == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + n + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of whole rows holding up to ``size`` bytes each, at least one row."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def word_spans(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the index of each row's first word."""
    inside = ~_SPACE[raw]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = offsets[1:-1]
    edge = edge[(edge > 0) & (edge < len(raw))]
    starts[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, offsets)


def hash_chunk(raw: np.ndarray, offsets: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of one chunk of rows, and the index of each row's first word."""
    start, end, first = word_spans(raw, offsets)
    power, inverse = _power_tables(len(raw) + 1)
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[fold_case][raw] * power[:-1], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start]), first


def hashed_rows(column: pa.Array | pa.ChunkedArray,
                fold_case: bool = True) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of rows: the first row's number, all word hashes, and each row's first word."""
    raw, offsets = utf8_column(column)
    for a, b in row_chunks(offsets):
        part = offsets[a:b + 1]
        words, first = hash_chunk(raw[part[0]:part[-1]], part - part[0], fold_case)
        yield a, words, first


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` consecutive words (runs may cross rows)."""
    count = max(len(words) - n + 1, 0)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        out += mix(words[k:k + count] + np.uint64(k + 1)) * np.uint64(2 * k + 3)
    return mix(out + np.uint64(n))


def shingle_sets(column: pa.Array | pa.ChunkedArray, n: int) -> Iterator[np.ndarray]:
    """Each row's sorted distinct hashes of ``n``-word shingles.

    A row with fewer than ``n`` words has its whole word sequence as one shingle;
    a row without words has none.
    """
    for _, words, first in hashed_rows(column):
        grams = sequence_hashes(words, n)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= n:
                yield np.unique(grams[a:b - n + 1])
            elif b > a:
                yield sequence_hashes(words[a:b], b - a)
            else:
                yield words[:0]
