"""Quality scores by logistic regression on hashed word n-grams.

Each text is a sparse vector: its words, pairs of words, and the shapes of its
words alone and in threes, hashed into a fixed number of slots, with the square
root of their counts, scaled to length one.  A shape has one sign for each run of
small letters, capitals, digits or the same mark, so that unseen words still tell
something.  The weights are fitted with follow-the-regularised-leader updates, which
leave most of them at zero, and a score is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.words import find_words, mix, range_hashes, slices, windows

SLOTS = 1 << 20
#: About so many labelled texts are learned from at most; each is seen this often.
MOST_LEARNED, ROUNDS = 6000, 3
LEARNING_RATE, SMOOTHING, L1, L2 = 0.5, 1.0, 0.02, 0.1
_SHAPE_BASE = 0xC2B2AE3D27D4EB4F
#: Signs of the bytes in shapes: letters beyond ASCII count as small ones.
_SIGNS = np.arange(256, dtype=np.uint64) + np.uint64(7)
_SIGNS[list(range(97, 123)) + list(range(128, 256))] = 1
_SIGNS[65:91] = 2
_SIGNS[48:58] = 3


def _shape_hashes(words) -> np.ndarray:
    signs = _SIGNS[words.data]
    new = np.ones(len(signs), bool)
    new[1:] = signs[1:] != signs[:-1]
    new[words.starts] = True
    at = np.concatenate(([0], np.cumsum(new)))
    return range_hashes(signs[new], _SHAPE_BASE, at[words.starts], at[words.ends])


def features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, slot and value of everything that is not zero, ordered by text."""
    words = find_words(data, bounds)
    of_word = np.repeat(np.arange(len(bounds) - 1), words.counts)
    plain, shapes = words.hashes(lower=True), _shape_hashes(words)
    owners, slots = [of_word, of_word], [plain, shapes + np.uint64(1)]
    for salt, (hashes, size) in enumerate(((plain, 2), (shapes, 3)), 2):
        found, first, at = windows(hashes, words.first, size)
        if size == 2:  # any word said twice in a row is the same feature
            found = np.where(hashes[first] == hashes[first + 1], np.uint64(0), found)
        owners.append(np.repeat(np.arange(len(at) - 1), np.diff(at)))
        slots.append(found + np.uint64(salt))
    keys = np.concatenate(owners) * SLOTS + (mix(np.concatenate(slots)) % np.uint64(SLOTS)).astype(np.int64)
    keys, n = np.unique(keys, return_counts=True)
    owner, values = keys // SLOTS, np.sqrt(n)
    length = np.sqrt(np.bincount(owner, values**2, len(bounds) - 1))
    return owner, keys % SLOTS, values / length[owner]


def fit(rows: list[tuple[np.ndarray, np.ndarray, float]]) -> np.ndarray:
    """Weights from slots, values and label of each row; slot ``SLOTS`` is the bias."""
    z, n, weights = (np.zeros(SLOTS + 1) for _ in range(3))
    rows = [(np.append(slots, SLOTS), np.append(values, 1.0), label) for slots, values, label in rows]
    order = np.random.default_rng(3)
    for _ in range(ROUNDS):
        for i in order.permutation(len(rows)):
            slots, x, label = rows[i]
            a, b = z[slots], n[slots]
            w = np.where(np.abs(a) <= L1, 0.0, -(a - np.sign(a) * L1) / ((SMOOTHING + np.sqrt(b)) / LEARNING_RATE + L2))
            g = (1 / (1 + np.exp(-w @ x)) - label) * x
            more = b + g * g
            z[slots] = a + g - (np.sqrt(more) - np.sqrt(b)) / LEARNING_RATE * w
            n[slots] = more
    strong = np.abs(z) > L1
    weights[strong] = -(z - np.sign(z) * L1)[strong] / ((SMOOTHING + np.sqrt(n[strong])) / LEARNING_RATE + L2)
    return weights


def _feature_rows(batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, bounds in slices(batch.column(2)):
            owner, slots, values = features(data, bounds)
            cuts = np.searchsorted(owner, np.arange(1, end - row))
            parts = [[p.tobytes() for p in np.split(x, cuts)] for x in (slots.astype(np.int32), values.astype(np.float32))]
            columns = [batch.column(0)[row:end], batch.column(1)[row:end], *(pa.array(p, pa.binary()) for p in parts)]
            yield pa.RecordBatch.from_arrays(columns, ["draw", "label", "slots", "values"])


def learn_quality(
    labelled: DataFrame, text_col: str = "text", label_col: str = "quality", hash_col: str | None = None
) -> np.ndarray:
    """Weights from the rows of ``labelled`` that have a text and a label of 0 or 1.

    Copies of a text count as one, with the mean of their labels.  If there are more
    than ``MOST_LEARNED`` different texts, about so many are drawn by a hash of their
    content.  Without labels every text scores one half.

    ``hash_col`` names a column that has the ``xxhash64`` of the text.  If ``labelled``
    is a join and the column was made before it, only drawn texts go through the join.
    """
    draw = F.col(hash_col) if hash_col else F.xxhash64(text_col)
    rows = labelled.select(draw.alias("draw"), F.col(label_col).cast("long").alias("label"), F.col(text_col).alias("text"))
    rows = rows.where("label in (0, 1) and text is not null")
    share = MOST_LEARNED / max(rows.select("draw").distinct().count(), MOST_LEARNED)
    drawn = rows.where(F.shiftrightunsigned("draw", 11) / F.lit(2.0**53) < share)
    drawn = drawn.groupBy("draw").agg(F.avg("label").alias("label"), F.first("text").alias("text"))
    found = drawn.mapInArrow(_feature_rows, "draw long, label double, slots binary, values binary").collect()
    found.sort(key=lambda r: r["draw"])
    return fit([(np.frombuffer(r["slots"], np.int32), np.frombuffer(r["values"], np.float32), r["label"]) for r in found])


def score_quality(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` for every row of ``docs``, from 0 to 1; higher is better.
    Null and empty texts get the score that the bias alone gives."""
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def run(batches):
        for batch in batches:
            for row, end, data, bounds in slices(batch.column(1)):
                owner, slots, values = features(data, bounds)
                sums = np.bincount(owner, shared.value[slots] * values, end - row) + float(shared.value[SLOTS])
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:end], pa.array(1 / (1 + np.exp(-sums)))], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)
