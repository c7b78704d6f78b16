"""Near-duplicate documents by b-bit MinHash.

Two documents are linked when their sets of word shingles overlap by at
least ``min_percent`` of their union.  The steps:

1. Each text becomes its shingle set, 125 minima of that set under random
   permutations, and 25 band keys of five minima each.  Of a minimum only the
   low four bits are kept.
2. Texts with equal sets form one class, so that a text copied a million times
   costs one row from here on.
3. Classes that share a band key meet at the smallest document of that band.
   The packed bits give an estimate of each such pair's overlap, corrected for
   bits that agree by chance; pairs far below the threshold are let go.
4. The other pairs are confirmed on their full shingle sets.
5. A band may still hold documents of several components.  Their full sets are
   compared in tiles of bounded size, so that no band is capped and only links leave
   a tile.

A pair at the threshold shares a band with a probability of 99.995 percent,
more similar pairs nearly always.  Every confirmed link is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.components import connected_components
from paylens.llm.words import find_words, mix, shingle_sets, slices
from paylens.sources.scratch import stored

BANDS, ROWS = 25, 5
MINIMA = BANDS * ROWS
BITS = 4
WORDS64 = -(-MINIMA * BITS // 64)
#: Estimates this many standard deviations under the threshold are let go.
DEVIATIONS = 5
TILE = 2048
#: Shingles that are compared at once within a tile.
COLUMNS = 4096
_FACTORS = np.random.default_rng(5).integers(0, 2**63, MINIMA, np.uint64) * np.uint64(2) + np.uint64(1)
_LOWEST_BITS = np.uint64(0x1111111111111111)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each permutation."""
    out = np.full(MINIMA, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 1024):
        np.minimum(out, (shingles[at : at + 1024, None] * _FACTORS).min(axis=0), out=out)
    return out >> np.uint64(20)


def pack_bits(values: np.ndarray) -> np.ndarray:
    """The low bits of the minima, sixteen to a 64-bit number."""
    low = np.zeros(WORDS64 * 16, np.uint64)
    low[:MINIMA] = values & np.uint64(2**BITS - 1)
    return (low.reshape(-1, 16) << (np.arange(16, dtype=np.uint64) * np.uint64(BITS))).sum(axis=1, dtype=np.uint64)


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Overlap of sets, from packed bits along the last axis: the share of equal
    entries less what agrees by chance."""
    x = a ^ b
    x |= x >> np.uint64(1)
    x |= x >> np.uint64(2)
    equal = 1 - np.bitwise_count(x & _LOWEST_BITS).sum(axis=-1, dtype=np.int64) / MINIMA
    return (equal - 2.0**-BITS) / (1 - 2.0**-BITS)


def least_estimate(min_percent: int) -> float:
    """The estimate under which a pair can't reach the threshold."""
    chance = 2.0**-BITS
    equal = chance + (1 - chance) * min_percent / 100
    return min_percent / 100 - DEVIATIONS * (equal * (1 - equal) / MINIMA) ** 0.5 / (1 - chance)


def _sets(batches, size: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids and shingle sets of some texts after the other, so that memory follows a
    slice and not the batch."""
    for batch in batches:
        for row, end, data, bounds in slices(batch.column(1)):
            yield batch.column(0)[row:end], shingle_sets(find_words(data, bounds), size)


def _sign(size: int):
    band = np.arange(1, BANDS + 1, dtype=np.uint64)

    def run(batches):
        for ids, sets in _sets(batches, size):
            counts, digests, bits, keys = [], [], [], []
            for s in sets:
                counts.append(len(s))
                digests.append((s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)))
                low = minima(s)
                bits.append(pack_bits(low).tobytes())
                rows = mix(low).reshape(BANDS, ROWS) * _FACTORS[:ROWS]
                keys.append(mix(rows.sum(axis=1, dtype=np.uint64) + band).view(np.int64))
            digests = np.array(digests, np.uint64).reshape(-1, 2).view(np.int64)
            flat = np.concatenate(keys) if keys else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    ids,
                    pa.array(counts, pa.int64()),
                    pa.array(digests[:, 0]),
                    pa.array(digests[:, 1]),
                    pa.array(bits, pa.binary()),
                    pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * BANDS, flat),
                ],
                ["node", "n_shingles", "set_a", "set_b", "bits", "bands"],
            )

    return run


def _shingle_bytes(size: int):
    def run(batches):
        for ids, sets in _sets(batches, size):
            sets = pa.array([s.tobytes() for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([ids, sets], ["node", "shingles"])

    return run


def _bit_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, WORDS64)


def _likely(least: float):
    def run(batches):
        for batch in batches:
            near = estimate(_bit_rows(batch.column("bits_a")), _bit_rows(batch.column("bits_b"))) >= least
            yield batch.select(["a", "b"]).filter(pa.array(near))

    return run


def _confirmed(min_percent: int):
    def run(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_of_a"), batch.column("set_of_b")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= min_percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _runs(batches, keys: int) -> Iterator[pa.Table]:
    """Rows with equal values in the first ``keys`` columns, which must follow
    each other, even over the end of a batch."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
        if not table.num_rows:
            continue
        cols = [table.column(i).to_numpy() for i in range(keys)]
        change = np.any([c[1:] != c[:-1] for c in cols], axis=0)
        cuts = np.concatenate(([0], np.flatnonzero(change) + 1))
        for a, b in zip(cuts, cuts[1:]):
            yield table.slice(a, b - a)
        rest = table.slice(cuts[-1])
    if rest is not None and rest.num_rows:
        yield rest


def _overlaps(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Size of the intersection of each left with each right set."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, shingle, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = n[shingle] > 1
    owner, shingle = owner[shared], (np.cumsum(n > 1) - 1)[shingle[shared]]
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    out = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, int((n > 1).sum()), COLUMNS):
        a, b = np.searchsorted(shingle, (at, at + COLUMNS))
        holds = np.zeros((len(sets), COLUMNS), np.float32)
        holds[owner[a:b], shingle[a:b] - at] = 1
        out += holds[left] @ holds[right].T
    return out


def _across_components(min_percent: int):
    """Links between components within each tile of a band: for each document one
    to each other component that it is linked with."""

    def run(batches):
        for tile in _runs(batches, 3):
            low, high = tile["low"][0].as_py(), tile["high"][0].as_py()
            part, node, comp = (tile[c].to_numpy() for c in ("part", "node", "component"))
            if comp.min() == comp.max():
                continue
            sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in tile["shingles"]]
            sizes = np.array([len(s) for s in sets])
            left, right = np.flatnonzero(part == low), np.flatnonzero(part == high)
            both = _overlaps(sets, left, right)
            linked = 100 * both >= min_percent * (sizes[left, None] + sizes[right] - both)
            i, j = np.nonzero(linked & (comp[left, None] != comp[right]))
            _, some = np.unique(np.stack([i, comp[right[j]]]), axis=1, return_index=True)
            a, b = node[left[i[some]]], node[right[j[some]]]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    return run


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, min_percent: int = 80
) -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Words are compared with A-Z in lower case.  ``component_id`` is the
    smallest id that links reach, and ``kept`` marks that document.  A text of
    fewer than ``shingle`` words counts as one shingle; a null or wordless text
    has none and is linked with nothing.  Ids are whole numbers; rows that share
    an id count as one document.  Rows without an id are linked with nothing,
    have a null component and are kept.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).alias("text"))
    signed = stored(
        texts.mapInArrow(
            _sign(shingle), "node long, n_shingles long, set_a long, set_b long, bits binary, bands array<long>"
        ),
        "signatures",
    )
    usable = signed.where("n_shingles > 0 and node is not null")
    classes = stored(usable.groupBy("set_a", "set_b").agg(F.min("node").alias("first")), "equal-sets")
    firsts = stored(
        usable.join(classes.select(F.col("first").alias("node")).distinct(), "node", "left_semi").select(
            "node", "bits", "bands"
        ),
        "distinct-sets",
    )

    banded = firsts.select("node", F.explode("bands").alias("band"))
    meeting = banded.groupBy("band").agg(F.min("node").alias("centre"), F.count("*").alias("size")).where("size > 1")
    members = stored(banded.join(stored(meeting, "shared-bands"), "band"), "band-members")
    bits = firsts.select("node", "bits")

    # Both sides of these joins grow with the documents, so neither is broadcast.
    met = members.select("node").distinct().hint("merge")
    sets = stored(
        texts.join(met, "node", "left_semi").mapInArrow(_shingle_bytes(shingle), "node long, shingles binary"), "shingle-sets"
    )

    def confirmed(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs, "likely-pairs").hint("merge")
        with_b = pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_of_b")), "b").hint("merge")
        return with_b.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_of_a")), "a").mapInArrow(
            _confirmed(min_percent), "a long, b long"
        )

    least = least_estimate(min_percent)
    stars = members.where("node != centre").select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct()
    links = stored(
        confirmed(
            stars.join(bits.select(F.col("node").alias("b"), F.col("bits").alias("bits_b")), "b")
            .join(bits.select(F.col("node").alias("a"), F.col("bits").alias("bits_a")), "a")
            .mapInArrow(_likely(least), "a long, b long")
        ),
        "links",
    )
    components = connected_components(links)

    wide = members.where("size > 2").join(components, "node", "left")
    wide = wide.select("band", "size", "node", F.coalesce("component", "node").alias("component"))
    mixed = wide.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    parts = F.ceil(F.col("size") / TILE).cast("long")
    tiles = (
        wide.join(stored(mixed.select("band"), "mixed-bands"), "band")
        .hint("merge")
        .join(sets, "node")
        .withColumn("part", F.pmod(F.xxhash64("node"), parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .select(
            "band", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
            "part", "node", "component", "shingles",
        )
    )
    across = (
        tiles.repartition("band", "low", "high")
        .sortWithinPartitions("band", "low", "high")
        .mapInArrow(_across_components(min_percent), "a long, b long")
    )
    more = stored(across.distinct(), "more-links")
    if not more.isEmpty():
        components = connected_components(links.union(more))

    named = stored(
        classes.join(components.withColumnRenamed("node", "first"), "first", "left").select(
            "set_a", "set_b", F.coalesce("component", "first").alias("component")
        ),
        "set-components",
    )
    found = signed.select("node", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left")
    component = F.when(F.col("node").isNull() | (F.col("n_shingles") == 0), F.col("node")).otherwise(F.col("component"))
    return found.select(
        F.col("node").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("node") == component, F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id."""
    groups = near_duplicate_groups(docs, id_col, text_col, **settings)
    dropped = stored(groups.where("not kept").select(id_col).distinct(), "near-copies")
    return docs.join(dropped, id_col, "left_anti")
