"""Words of Arrow text columns as numpy arrays: positions and 64-bit hashes, without a Python object per word.

A text column arrives as one byte buffer with an offset per document. A table of 256 byte classes says which bytes
separate words (class 0); a word is a run of bytes of one class. Word hashes are polynomials over the bytes, taken
from running sums, so their cost doesn't depend on the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
CHUNK = 1 << 18
BLOCK_BYTES = 8 << 20
#: For models, whose working memory is up to a hundred times the text.
SMALL_BLOCK_BYTES = 1 << 19

SPACES = np.ones(256, np.uint8)
SPACES[[9, 10, 11, 12, 13, 32]] = 0

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_ALNUM = np.zeros(256, np.uint8)
for _first, _last in ((48, 57), (65, 90), (97, 122), (128, 255)):
    _ALNUM[_first : _last + 1] = 1
#: Letters, digits and everything beyond ASCII make words; the rest separates them.
ALNUM = _ALNUM
#: As ALNUM, and runs of signs such as "###" are words of their own.
ALNUM_OR_SIGNS = np.where(SPACES == 0, 0, np.where(_ALNUM == 1, 1, 2)).astype(np.uint8)


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offset of each text plus the end. Null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_blocks(column: pa.Array | pa.ChunkedArray, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut the rows into runs of about so many bytes of text (at least one row each), to bound working memory."""
    _, offsets = text_buffer(column)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1)
        yield first, last
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each document the number of words before it (plus the total)."""
    if len(data) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    kind = classes[data]
    change = np.empty(len(data) + 1, bool)
    change[0] = change[-1] = True
    np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
    change[offsets] = True
    edges = np.flatnonzero(change)
    inside = kind[edges[:-1]] != 0
    starts, ends = edges[:-1][inside], edges[1:][inside]
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(CHUNK + 1, BASE, np.uint64), np.full(CHUNK + 1, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each word (ASCII capitals read as small letters unless ``lower`` is off)."""
    out = np.zeros(len(starts), np.uint64)
    up, down = _powers()
    i, n = 0, len(starts)
    while i < n:
        at = int(starts[i])
        j = int(np.searchsorted(ends, at + CHUNK, side="right"))
        if j <= i:
            out[i] = _hash_long(data[at : ends[i]], lower)
            i += 1
            continue
        piece = data[at : ends[j - 1]]
        values = (LOWER[piece] if lower else piece).astype(np.uint64) + np.uint64(1)
        total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=total[1:])
        s, e = starts[i:j] - at, ends[i:j] - at
        out[i:j] = (total[e] - total[s]) * down[s]
        i = j
    return mix(out)


def _hash_long(word: np.ndarray, lower: bool) -> int:
    up, _ = _powers()
    total, factor = 0, 1
    for k in range(0, len(word), CHUNK):
        piece = word[k : k + CHUNK]
        values = (LOWER[piece] if lower else piece).astype(np.uint64) + np.uint64(1)
        total += int((values * up[: len(values)]).sum(dtype=np.uint64)) * factor
        factor = factor * int(up[CHUNK]) % (1 << 64)
    return total % (1 << 64)


def sum_by_document(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive bounds; empty documents get 0."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, axis=0, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
