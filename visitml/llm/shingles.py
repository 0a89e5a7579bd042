"""Word shingles of whole texts as 64-bit hashes, computed in NumPy per Arrow batch.

Words are runs of bytes other than the blank and U+0009 to U+000D, with A-Z
lower-cased. Hashing works on the UTF-8 bytes of many texts at once, so its cost
is a few array passes over the text instead of Python work for every word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS = 5
#: Texts are hashed in groups of about this many bytes, which bounds a task's memory.
GROUP_BYTES = 1 << 21

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = int(_RANDOM.integers(1, 1 << 63)) | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACES = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_groups(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into groups: (first row, bytes, offsets of its rows)."""
    column = texts.cast(pa.large_binary()).fill_null(b"")
    if len(column) == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + GROUP_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The row and the hash of every word, in text order."""
    solid = ~_BLANK[data]
    starts = solid.copy()
    starts[1:] &= ~solid[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    starts[edges] = solid[edges]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:]
    last = offsets[1:][offsets[1:] > 0] - 1
    ends[last] = solid[last]
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[_LOWER[data]] * _powers(_BASE, len(data)), out=total[1:])
    hashes = mixed((total[end] - total[begin]) * _powers(_BASE_INVERSE, len(data) + 1)[begin])
    return np.searchsorted(offsets, begin, "right") - 1, hashes


def shingle_sets(texts: pa.Array, words: int = WORDS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct shingles of each text: (first row, sorted hashes, offsets of the rows).

    A text of fewer words than a shingle has its whole word sequence as its one
    shingle; a null, empty or blank text has none.
    """
    for first, data, offsets in text_groups(texts):
        rows, hashes = word_hashes(data, offsets)
        counts = np.bincount(rows, minlength=len(offsets) - 1)
        row_end = np.cumsum(counts)
        sums = np.zeros(len(hashes), np.uint64)
        left = np.repeat(row_end, counts) - np.arange(len(hashes))
        for k in range(words):
            inside = np.flatnonzero(left > k)
            sums[inside] += hashes[inside + k] * _PLACES[k]
        keep = (left >= words) | ((counts[rows] < words) & (left == counts[rows]))
        rows, sums = rows[keep], mixed(sums[keep])
        order = np.lexsort((sums, rows))
        rows, sums = rows[order], sums[order]
        new = np.ones(len(sums), bool)
        new[1:] = (sums[1:] != sums[:-1]) | (rows[1:] != rows[:-1])
        rows, sums = rows[new], sums[new]
        yield first, sums, np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(offsets) - 1))])
