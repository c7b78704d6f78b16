"""Vectorised words, word windows and their hashes for Arrow text columns.

Tasks that work on words handle whole Arrow batches with numpy instead of
one Python string at a time.  A word is a run of bytes other than space and
the control characters 9 to 13; all offsets are byte offsets into UTF-8.
Hashes have 64 bits and depend on content alone, so that they agree between
tasks, machines and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
IS_WORD = np.ones(256, bool)
IS_WORD[[32, 9, 10, 11, 12, 13]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_CODES = np.random.default_rng(11).integers(1, 2**64, 256, np.uint64, endpoint=False)
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of the hashes over all 64."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


@cache
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _power_table(base: int, needed: int) -> np.ndarray:
    """base**i modulo 2**64, in sizes that are powers of two to reuse them."""
    return _powers(base, max(1 << 16, 1 << int(needed).bit_length()))


def range_hashes(codes: np.ndarray, base: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each range of ``codes``, by its content and not its position."""
    n = len(codes)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(codes * _power_table(base, n)[:n], out=sums[1:])
    back = _power_table(pow(base, -1, 2**64), n)
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of some texts.  Text i has words first[i] to first[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, lower: bool = False) -> np.ndarray:
        data = LOWER[self.data] if lower else self.data
        return range_hashes(_BYTE_CODES[data], _BYTE_BASE, self.starts, self.ends)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; null
    is an empty text."""
    if column.null_count:
        column = pc.fill_null(column, "")
    if pa.types.is_large_string(column.type):
        kind = np.int64
    else:
        column, kind = column.cast(pa.string()), np.int32
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``size`` bytes, so
    that working memory follows the slice and not the batch.  Yields the first
    and last row (exclusive), the bytes and the offsets."""
    data, bounds = text_buffers(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        yield row, end, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


def find_words(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray = IS_WORD) -> Words:
    """Words of the texts that ``bounds`` cuts ``data`` into; a word never
    reaches over the end of its text."""
    word = inside[data]
    starts, ends = word.copy(), word.copy()
    starts[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    starts[cuts] = word[cuts]
    ends[cuts - 1] = word[cuts - 1]
    starts = np.flatnonzero(starts)
    return Words(data, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds))


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of ``size`` words inside one text: its hash, the index of its
    first word, and for each text where its windows begin and end."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    bounds = np.concatenate(([0], np.cumsum(counts)))
    starts = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], counts)
    return range_hashes(hashes, _WORD_BASE, starts, starts + size), starts, bounds


def shingle_sets(words: Words, size: int, lower: bool = True) -> list[np.ndarray]:
    """The sorted distinct ``size``-word shingles of each text.  A text of
    fewer words has its whole sequence as the only one; without words the set
    is empty."""
    hashes = words.hashes(lower)
    shingles, _, bounds = windows(hashes, words.first, size)
    out = [np.unique(shingles[a:b]) for a, b in zip(bounds, bounds[1:])]
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    if len(short):
        whole = range_hashes(hashes, _WORD_BASE, words.first[short], words.first[short + 1])
        for i, h in zip(short, whole):
            out[i] = np.array([h], np.uint64)
    return out
