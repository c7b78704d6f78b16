"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words in which words ``period`` apart are the same, at least
three times over and at least 24 words long, that no word beside it extends.  All runs
of a text are found:

1. For every period p, the grid of every p-th word meets each run of that period early
   enough that eight more words follow which equal those p further on.  Together the
   grids hold n * log(n) places, of which few pass.
2. From such a place the run is followed to both ends, in constant time for any length.
   Only the suffixes at places of a difference cover are sorted.  Any two places reach,
   after the same few words, two that are covered, and the words which these have in
   common come from a sparse table of minima over the sorted neighbours.

Several texts are searched at once, with marks between them that equal nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.words import Words, find_words, mix, range_hashes, slices

LEAST_WORDS, LEAST_REPEATS = 24, 3
#: Equal words that follow the first grid place of any run: at least 9 for these limits.
PROBE = 8
#: Every difference modulo STEP is one of two places of the cover.
STEP, COVER = 31, np.array([0, 1, 3, 8, 12, 18])
#: Places that are followed at once.
AT_ONCE = 1 << 16
#: Found runs of so many words are marked, so that multiples of their period pass them by.
LONG_RUN = 256
_BASE = 0xC2B2AE3D27D4EB4F
_MARK = np.uint64(1 << 63)


class CommonPrefixes:
    """How many words the suffixes at any two places of a sequence have in common."""

    def __init__(self, words: np.ndarray):
        self.words = np.concatenate((words, mix(_MARK + np.arange(4 * STEP, dtype=np.uint64))))
        rows = len(self.words) // STEP - 1
        places = (np.arange(rows)[:, None] * STEP + COVER).reshape(-1)
        ranks = [np.unique(range_hashes(self.words, _BASE, places, places + STEP), return_inverse=True)[1]]
        while ranks[-1].max() + 1 < len(places):  # twice as many blocks of STEP words each time
            ahead = self._ahead(ranks[-1], np.arange(len(places)), len(ranks) - 1)
            ranks.append(np.unique(ranks[-1] * (len(places) + 1) + ahead + 1, return_inverse=True)[1])
        self.rank = ranks[-1]
        order = np.argsort(self.rank)
        left, right = order[:-1].copy(), order[1:].copy()
        blocks = np.zeros(len(left), np.int64)
        for level in reversed(range(len(ranks))):
            rank = np.append(ranks[level], -1)
            same = rank[np.minimum(left, len(places))] == rank[np.minimum(right, len(places))]
            blocks[same] += 1 << level
            left[same] += len(COVER) << level
            right[same] += len(COVER) << level
        self.lowest = [blocks]
        while 2 << len(self.lowest) - 1 <= len(blocks):
            last, span = self.lowest[-1], 1 << len(self.lowest) - 1
            self.lowest.append(np.minimum(last[:-span], last[span:]))
        column = np.full(STEP, -1)
        column[COVER] = np.arange(len(COVER))
        self.column = column
        self.first = np.zeros(STEP, np.int64)  # for each difference, the cover's place that it starts from
        for a in COVER:
            self.first[(COVER - a) % STEP] = a

    @staticmethod
    def _ahead(rank: np.ndarray, at: np.ndarray, level: int) -> np.ndarray:
        at = at + (len(COVER) << level)
        return np.where(at < len(rank), rank[np.minimum(at, len(rank) - 1)], -1)

    def _equal(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from two places on, compared one by one up to ``most``."""
        out, going = np.zeros(len(a), np.int64), np.arange(len(a))
        for step in range(int(most.max(initial=0))):
            going = going[most[going] > step]
            going = going[self.words[a[going] + step] == self.words[b[going] + step]]
            out[going] += 1
        return out

    def _covered(self, at: np.ndarray) -> np.ndarray:
        return self.rank[at // STEP * len(COVER) + self.column[at % STEP]]

    def length(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words from places ``a`` and ``b`` on, which must differ."""
        ahead = (self.first[(b - a) % STEP] - a) % STEP
        out = self._equal(a, b, ahead)
        far = np.flatnonzero(out == ahead)
        a, b = a[far] + ahead[far], b[far] + ahead[far]
        x, y = self._covered(a), self._covered(b)
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp(high - low)[1] - 1
        blocks = np.zeros(len(far), np.int64)
        for k in np.unique(level):
            some = level == k
            blocks[some] = np.minimum(self.lowest[k][low[some]], self.lowest[k][high[some] - (1 << k)])
        a, b = a + blocks * STEP, b + blocks * STEP
        out[far] += blocks * STEP + self._equal(a, b, np.full(len(far), STEP))
        return out


def repeated_stretches(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs, by start and period.  ``longest`` is the length
    of the longest text in ``words``."""
    n = len(words)
    probes = range_hashes(words, _BASE, np.arange(max(0, n - PROBE + 1)), np.arange(PROBE, max(PROBE, n + 1)))
    found = [np.zeros((3, 0), np.int64)]
    places, waiting, ends = [], 0, None
    known = np.zeros((3, n), np.int64)  # start, end and period of a long run around each word
    known[2] = n + 1

    def follow():
        nonlocal places, waiting, ends
        if places:
            ends = ends or (CommonPrefixes(words), CommonPrefixes(words[::-1]))
            at, period = (np.concatenate(x) for x in zip(*places))
            for k in range(0, len(at), AT_ONCE):
                a, p = at[k : k + AT_ONCE], period[k : k + AT_ONCE]
                runs = np.stack([a - ends[1].length(n - a, n - a - p), a + p + ends[0].length(a, a + p), p])
                length = runs[1] - runs[0]
                runs = runs[:, (length >= LEAST_WORDS) & (length >= LEAST_REPEATS * p)]
                found.append(runs := np.unique(runs, axis=1))
                for run in runs[:, runs[1] - runs[0] >= LONG_RUN].T:
                    if known[2, run[0]] > run[2]:
                        known[:, run[0] : run[1]] = run[:, None]
        places, waiting = [], 0

    for period in range(1, longest // LEAST_REPEATS + 1):
        at = np.flatnonzero(probes[:-period:period] == probes[period::period]) * period
        if not len(at):
            continue
        if period <= PROBE:  # the place before it has met the same run
            at = at[np.diff(at, prepend=-1 - period) != period]
        start, end, less = known[:, at]
        at = at[(period % less != 0) | (at + period >= end) | (end - start < period + less)]
        if len(at):
            places.append((at, np.full(len(at), period)))
            waiting += len(at)
            if waiting >= AT_ONCE:
                follow()
    follow()
    start, end, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, end, start))  # a multiple of the smallest period has the same ends
    first = np.ones(len(order), bool)
    first[1:] = (start[order][1:] != start[order][:-1]) | (end[order][1:] != end[order][:-1])
    order = order[first]
    order = order[np.lexsort((period[order], start[order]))]
    return start[order], end[order], period[order]


def _with_marks(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words with a mark after each text, and where each text begins."""
    texts = np.arange(len(words.counts))
    out = np.empty(len(words.starts) + len(texts), np.uint64)
    marks = words.first[1:] + texts
    is_word = np.ones(len(out), bool)
    is_word[marks] = False
    out[is_word] = words.hashes()
    out[marks] = mix(_MARK + np.uint64(4 * STEP) + texts.astype(np.uint64))
    return out, words.first[:-1] + texts


def _without_repeats(words: Words, text: int, end: int, runs: np.ndarray) -> str:
    """A text without what its runs repeat."""
    a, b = words.first[text : text + 2]
    steps = np.zeros(b - a + 1, np.int64)
    np.add.at(steps, runs[0] + runs[2], 1)
    np.add.at(steps, runs[1], -1)
    keep = np.cumsum(steps[:-1]) == 0
    lengths = np.diff(np.append(words.starts[a:b], end))  # each word with the space behind it
    return words.data[words.starts[a] : end][np.repeat(keep, lengths)].tobytes().decode("utf-8", "replace")


def _search(batches):
    fields = ("start", "length", "period")
    for batch in batches:
        for row, end, data, bounds in slices(batch.column(1)):
            words = find_words(data, bounds)
            hashes, first = _with_marks(words)
            start, stop, period = repeated_stretches(hashes, int(words.counts.max(initial=0)))
            owner = np.searchsorted(first, start, "right") - 1
            runs = np.stack([start - first[owner], stop - first[owner], period])
            cuts = np.searchsorted(owner, np.arange(end - row + 1)).astype(np.int32)
            texts = batch.column(1)[row:end].to_pylist()
            for i in np.unique(owner):
                texts[i] = _without_repeats(words, i, bounds[i + 1], runs[:, cuts[i] : cuts[i + 1]])
            structs = pa.StructArray.from_arrays([pa.array(x) for x in (runs[0], runs[1] - runs[0], period)], fields)
            columns = [batch.column(0)[row:end], pa.ListArray.from_arrays(cuts, structs), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "runs", "text"])


def collapse_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, runs, text)`` for every row of ``docs``.

    ``runs`` lists each run's ``start`` (the number of its first word, from 0),
    ``length`` and smallest ``period``, by start and period.  The text comes without the
    words that any run holds after its first period; the white space between the others
    stays.  Words are runs of characters other than space and the control characters 9
    to 13.  A text without runs comes as it is, a null text as null with no runs.
    Repeated rows are searched one by one, other columns are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, runs array<struct<start: long, length: long, period: long>>, text string"
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(_search, schema)
    return found.toDF(id_col, "runs", text_col)
