"""Removal of passages that an earlier document already has.

A window is ``window`` consecutive words.  Every word under a window that also
stands in a document with a smaller id is removed.  Few windows repeat, so most
are never shuffled:

1. Windows that follow each other and hold the same smallest run of ``window / 2``
   words form a unit; equal windows have equal smallest runs, wherever they stand.
   Each partition counts the runs of its units in a count-min sketch.  The merged
   sketch may count a run too often, never too rarely.
2. A second pass keeps the units whose run may occur twice.  Units of equal
   windows are settled together: all but those of the first document go.
3. What is left, one unit for each different row of windows, is compared window by
   window, if its run really occurs in several of them.

The sketch has a fixed size.  Where it is too small for a corpus it lets more units
through, which steps 2 and 3 sort out; the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.llm.columns import unused_names
from paylens.llm.words import Words, find_words, mix, range_hashes, slices, windows
from paylens.sources.scratch import stored

#: The sketch: rows of cells, each cut into blocks that are merged apart.
ROWS, BLOCKS, BLOCK_CELLS = 2, 128, 1 << 20
MERGERS = 16
UNIT_WINDOWS = 1024
_UNIT_BASE = 0xA24BAED4963EE407


def _units(words: Words, size: int) -> tuple[np.ndarray, ...]:
    """For each unit: its text, smallest run, first and last window (exclusive)
    among all windows; also the windows' hashes and the first window of each text."""
    hashes = words.hashes()
    found, _, bounds = windows(hashes, words.first, size)
    half = size // 2
    runs, _, at = windows(hashes, words.first, half)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    place = np.arange(len(found)) - bounds[owner]
    low, span, reach = runs, 1, size - half + 1
    while span * 2 <= reach:
        low = np.minimum(low[: len(low) - span], low[span:])
        span *= 2
    first = at[owner] + place
    smallest = np.minimum(low[first], low[first + reach - span]) if len(found) else found
    change = np.ones(len(found), bool)
    change[1:] = (smallest[1:] != smallest[:-1]) | (place[1:] % UNIT_WINDOWS == 0)
    starts = np.flatnonzero(change)
    return owner[starts], smallest[starts], starts, np.append(starts[1:], len(found)), found, bounds


def _cells(runs: np.ndarray) -> list[np.ndarray]:
    """The cell of each run in each row of the sketch."""
    other = mix(runs)
    cells = np.uint64(BLOCKS * BLOCK_CELLS)
    return [(h % cells) + np.uint64(row) * cells for row, h in enumerate((runs, other))]


def _block_rows(cells: np.ndarray, twice: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sorted cells as a row for each block; cells counted twice come last."""
    for at, some in enumerate((cells, twice)):
        blocks, starts = np.unique(some // np.uint64(BLOCK_CELLS), return_index=True)
        parts = np.split((some % np.uint64(BLOCK_CELLS)).astype(np.uint32), starts[1:]) if len(blocks) else []
        columns = [pa.array(blocks.astype(np.int64)), pa.array(np.full(len(blocks), at)), pa.array([p.tobytes() for p in parts], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["block", "again", "cells"])


def _sketch(size: int):
    def run(batches):
        for batch in batches:
            seen = [np.zeros(0, np.uint64)]
            for _, _, data, bounds in slices(batch.column(0)):
                seen.extend(_cells(_units(find_words(data, bounds), size)[1]))
            cells, n = np.unique(np.concatenate(seen), return_counts=True)
            yield from _block_rows(cells, cells[n > 1])

    return run


def _block_counts(batches) -> Iterator[tuple[int, np.ndarray]]:
    """Each block, whose rows follow each other, with its cells' counts up to two."""
    block, counts = None, np.zeros(BLOCK_CELLS, np.uint8)
    for batch in batches:
        for at, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
            if at != block:
                if block is not None:
                    yield block, counts
                block, counts = at, np.zeros(BLOCK_CELLS, np.uint8)
            cells = np.frombuffer(cells.as_buffer(), np.uint32)
            counts[cells] = np.minimum(counts[cells] + 1, 2)
    if block is not None:
        yield block, counts


def _merge(batches) -> Iterator[pa.RecordBatch]:
    for block, counts in _block_counts(batches):
        base = np.uint64(block * BLOCK_CELLS)
        yield from _block_rows(*(np.flatnonzero(counts > n).astype(np.uint64) + base for n in (0, 1)))


def _merge_to_bits(batches) -> Iterator[pa.RecordBatch]:
    for block, counts in _block_counts(batches):
        bits = np.packbits(counts > 1).tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([bits], pa.binary())], ["block", "bits"])


def repeated_runs(texts: DataFrame, size: int) -> np.ndarray:
    """One bit for each cell of the merged sketch: whether its count reaches two."""
    rows = texts.select("text").mapInArrow(_sketch(size), "block long, again long, cells binary")
    rows = rows.withColumn("part", F.pmod(F.spark_partition_id(), F.lit(MERGERS)))
    rows = rows.repartition("block", "part").sortWithinPartitions("block", "part").select("block", "cells")
    rows = rows.mapInArrow(_merge, "block long, again long, cells binary")
    rows = rows.repartition("block").sortWithinPartitions("block").select("block", "cells")
    bits = np.zeros((ROWS * BLOCKS, BLOCK_CELLS // 8), np.uint8)
    for row in rows.mapInArrow(_merge_to_bits, "block long, bits binary").toLocalIterator():
        bits[row.block] = np.frombuffer(row.bits, np.uint8)
    return bits.reshape(-1)


def _repeated_units(size: int, sketch):
    def run(batches):
        for batch in batches:
            for row, _, data, bounds in slices(batch.column(1)):
                owner, runs, starts, ends, hashes, first = _units(find_words(data, bounds), size)
                keep = np.ones(len(runs), bool)
                for cells in _cells(runs):
                    keep &= (sketch.value[cells >> np.uint64(3)] << (cells & np.uint64(7)).astype(np.uint8) & 128) > 0
                owner, runs, starts, ends = (x[keep] for x in (owner, runs, starts, ends))
                units = range_hashes(hashes, _UNIT_BASE, starts, ends)
                order = np.lexsort((units, owner))  # a unit that a text has several times is one row
                new = np.ones(len(order), bool)
                new[1:] = (units[order][1:] != units[order][:-1]) | (owner[order][1:] != owner[order][:-1])
                places = (starts - first[owner])[order]
                some = order[new]
                columns = [
                    pa.array(units[some].view(np.int64)),
                    batch.column(0).take(pa.array(row + owner[some])),
                    pa.ListArray.from_arrays(np.append(np.flatnonzero(new), len(order)).astype(np.int32), places),
                    pa.array((ends - starts)[some]),
                    pa.array(runs[some].view(np.int64)),
                    pa.array([hashes[a:b].tobytes() for a, b in zip(starts[some], ends[some])], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["unit", "id", "places", "n", "run", "windows"])

    return run


def _each_window(batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n = batch.column("n").to_numpy()
        rows = np.repeat(np.arange(len(n)), n)
        place = np.arange(len(rows)) - np.repeat(np.cumsum(n) - n, n)
        hashes = np.frombuffer(b"".join(batch.column("windows").to_pylist()), np.int64)
        columns = [pa.array(hashes), *(batch.column(c).take(pa.array(rows)) for c in ("id", "places")), pa.array(place)]
        yield pa.RecordBatch.from_arrays(columns, ["window", "id", "places", "ahead"])


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """``(id, at, n)``: ``n`` windows from the ``at``-th on that an earlier
    document has.  Rows without an id are left out."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_runs(texts, window))
    kind = texts.schema["id"].dataType.simpleString()
    columns = f"unit long, id {kind}, places array<long>, n long, run long, windows binary"
    units = stored(texts.mapInArrow(_repeated_units(window, sketch), columns), "repeated-units")

    firsts = units.groupBy("unit").agg(F.min(F.struct("id", "places", "n", "run", "windows")).alias("of"))
    firsts = stored(firsts.select("unit", "of.*"), "first-units")
    settled = (
        units.select("unit", "id", "places", "n")
        .join(firsts.select("unit", F.col("id").alias("first")), "unit")
        .where("first < id")
        .select("id", F.explode("places").alias("at"), "n")
    )
    several = firsts.groupBy("run").agg(F.count("*").alias("units")).where("units > 1").select("run")
    rest = firsts.join(several, "run", "left_semi").select("id", "places", "n", "windows")
    each = stored(rest.mapInArrow(_each_window, f"window long, id {kind}, places array<long>, ahead long"), "windows")
    earliest = each.groupBy("window").agg(F.min("id").alias("first"))
    later = each.join(earliest, "window").where("first < id").withColumn("at", F.explode("places"))
    return settled.union(later.select("id", F.col("at") + F.col("ahead"), F.lit(1).cast("long")))


def _cut(size: int, text_at: int, names: list[str]):
    """Texts without the words under the windows in the last column, and as many of the
    two counts as ``names`` has room for."""

    def run(batches):
        for batch in batches:
            spots, column = batch.column(batch.num_columns - 1), batch.column(text_at)
            n_words, n_removed, texts = [np.zeros(0, np.int64)], np.zeros(len(column), np.int64), {}
            for row, _, data, bounds in slices(column):
                words = find_words(data, bounds)
                n_words.append(words.counts)
                for i in np.flatnonzero(np.diff(bounds)):
                    if not (found := spots[int(row + i)].as_py()):
                        continue
                    (a, b), (start, end) = words.first[i : i + 2], bounds[i : i + 2]
                    steps = np.zeros(b - a + 1, np.int64)
                    for spot in found:
                        if spot["at"] < b - a:
                            steps[spot["at"]] += 1
                            steps[min(spot["at"] + spot["n"] + size - 1, b - a)] -= 1
                    keep = np.cumsum(steps[:-1]) == 0
                    n_removed[row + i] = b - a - keep.sum()
                    lengths = np.diff(np.append(words.starts[a:b], end))  # each word with the space behind it
                    rest = data[words.starts[a] : end][np.repeat(keep, lengths)]
                    texts[int(row + i)] = rest.tobytes().decode("utf-8", "replace")
            if texts:
                column = pa.array([texts.get(i, t) for i, t in enumerate(column.to_pylist())], pa.string())
            columns = batch.columns[:-1]
            columns[text_at] = column
            columns += [pa.array(np.concatenate(n_words)), pa.array(n_removed)]
            yield pa.RecordBatch.from_arrays(columns[: len(names)], names)

    return run


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50, counts=("n_words", "n_removed")
) -> DataFrame:
    """``docs`` without the words that an earlier document has in a window, and with
    the numbers of words and of removed words in two more columns, named ``counts``,
    which replace columns of these names.  Without ``counts`` there are no more columns.

    Words are runs of characters other than space and the control characters 9 to
    13, compared as they are.  What stays keeps its line breaks and spaces.  Null
    texts stay null and have no words.  Rows that share an id count as one document,
    so that one doesn't remove the other; of a row without an id nothing is removed.
    """
    docs = docs.drop(*counts)
    found = repeated_windows(docs, id_col, text_col, window)
    key, places = unused_names(docs, "spots_id", "spots")
    spots = found.groupBy(F.col("id").alias(key)).agg(F.collect_list(F.struct("at", "n")).alias(places))
    joined = docs.join(stored(spots, "spots"), F.col(id_col) == F.col(key), "left").drop(key)
    fields = [*docs.schema.fields, *(T.StructField(c, T.LongType()) for c in counts)]
    run = _cut(window, docs.columns.index(text_col), [f.name for f in fields])
    return joined.mapInArrow(run, T.StructType(fields))
