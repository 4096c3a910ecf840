"""Whole texts as byte arrays: words, hashes and shingles of many documents at once.

Arrow hands a Python worker the texts of a batch as one block of UTF-8 bytes. The functions here
find words and hash them with numpy over that block, in portions of about ``BLOCK_BYTES`` (a
longer text is one portion), so memory stays small and no text is cut.

A word is a run of bytes other than the ASCII white space characters; its hash ignores the case
of A-Z. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_STEP = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values (a bijection)."""
    h = np.asarray(h, np.uint64)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_EXACT_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
_LOWER_BYTE = _EXACT_BYTE[LOWER]
_INVERSE = pow(_STEP, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """The first n powers of an odd base modulo 2**64."""
    if base not in _powers or len(_powers[base]) < n:
        size = max(n, BLOCK_BYTES + 1)
        values = np.full(size, base, np.uint64)
        values[0] = 1
        _powers[base] = np.multiply.accumulate(values)
        if size > 4 * BLOCK_BYTES:
            return _powers.pop(base)
    return _powers[base][:n]


class Spans:
    """Hashes of any stretches of a sequence of 64-bit symbols, from one running sum."""

    def __init__(self, symbols: np.ndarray):
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * _power(_STEP, len(symbols)), out=self.sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        inverse = _power(_INVERSE, len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * inverse[starts])


class Block(NamedTuple):
    """Texts ``first`` to ``last`` (exclusive) of a batch: their bytes and where each begins."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def blocks(column: pa.Array, size: int = BLOCK_BYTES, most: int | None = None) -> Iterator[Block]:
    """The texts of an Arrow column (null: empty), in portions of about ``size`` bytes, ``most`` texts each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(n, max(last, first + 1), first + (most or n))
        yield Block(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def byte_symbols(data: np.ndarray) -> np.ndarray:
    """A 64-bit symbol for each byte."""
    return _EXACT_BYTE[data]


class Words(NamedTuple):
    """Word positions in a block, their hashes, and the index of each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def words(block: Block, space: np.ndarray = SPACE) -> Words:
    """The words of a block, parted by the bytes marked in ``space``; none runs over the end of its text."""
    data, offsets = block.data, block.offsets
    inside = ~space[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    hashes = Spans(_LOWER_BYTE[data]).hash(starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def shingles(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's n-word shingles in order, and the index of each text's first.

    A text with fewer words gives its whole word sequence as one shingle, a text without words
    none.
    """
    counts = np.diff(found.offsets)
    sizes = np.where(counts > 0, np.maximum(counts - n + 1, 1), 0)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    starts = found.offsets[:-1][owner] + np.arange(offsets[-1]) - offsets[:-1][owner]
    ends = np.minimum(starts + n, found.offsets[1:][owner])
    return Spans(found.hashes).hash(starts, ends), offsets


def distinct(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes, sorted by text and value."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    keep = np.ones(len(hashes), bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[keep], np.searchsorted(owner[keep], np.arange(len(offsets)))


def per_text(ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, empty) -> np.ndarray:
    """``ufunc.reduce`` over each text's values; ``empty`` for texts without any."""
    out = np.full((len(offsets) - 1, *values.shape[1:]), empty, values.dtype)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        out[full] = ufunc.reduceat(values, offsets[full])
    return out


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow list column from flat values."""
    return pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), pa.array(values)).cast(pa.list_(pa.array(values[:0]).type))
