"""Quality rules on how well a public vocabulary splits a text.

Ordinary text of a language has a typical number of characters for each token, a
typical share of tokens that spell a character in bytes, and a typical variety of
tokens.  Texts far outside the range of their language are rejected, beside texts
that are short or repeat themselves.
"""

from __future__ import annotations

from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.tokens import LITERAL, SPACE, PieceEncoder, read_model
from paylens.llm.words import find_words, mix, range_hashes, slices, windows
from paylens.sources.scratch import stored

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Distance from the middle of a language's texts, in times of the middle distance,
#: beyond which a text is rejected.  Short texts vary more and get a wider band.
BAND, SHORT = 5.0, 8.0
#: A band is never narrower than this share of the middle.
LEAST_BAND = 0.03
#: The same for the share of tokens spelled in bytes, whose middle is often zero.  Line
#: breaks count as bytes in the vocabulary, so they are left out.
LEAST_BYTE_BAND = 0.1
MEASURES = ("chars_per_token", "byte_share", "entropy_share")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: The variety of tokens is measured in blocks of so many, which every text with enough
#: words fills, so that it doesn't depend on the length of a text.
BLOCK = LEAST_WORDS
_LINE_BASE = 0x9FB21C651E98DF25
_TEXT_BASE = np.uint64(0xD6E8FEB86659FD93)


class LibraryEncoder(PieceEncoder):
    """The same ids, with new words split by the SentencePiece library.  It needs a
    word at once, which measures of whole texts can afford."""

    def __init__(self, model: bytes):
        import sentencepiece

        super().__init__(model)
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)

    def new_word(self, word: str) -> bytes:
        if len(word) < 2:
            return super().new_word(word)
        ids = self.library.encode(word[1:].replace(LITERAL, SPACE))  # it adds the space itself
        return array("i", ids).tobytes()


@lru_cache(1)
def encoder(model: bytes) -> LibraryEncoder:
    """One encoder for each Python process, which keeps what it remembers."""
    return LibraryEncoder(model)


def _repeats(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash whether its text has it twice or more, and whether earlier."""
    keys = mix(hashes + owner.astype(np.uint64) * _TEXT_BASE)
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, earlier = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = earlier[order[1:][same]] = True
    return twice, earlier


def count_words(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Words, their characters, symbols, repeated lines and repeated words of texts."""
    per_text = lambda marks: np.diff(np.concatenate(([0], np.cumsum(marks)))[bounds])
    words = find_words(data, bounds)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.starts] += 1
    inside[words.ends] -= 1
    inside = np.cumsum(inside[:-1]) > 0

    triples, first, at = windows(words.hashes(), words.first, 3)
    twice, _ = _repeats(triples, np.repeat(np.arange(len(at) - 1), np.diff(at)))
    covered = np.zeros(len(words.starts) + 3, bool)
    for ahead in range(3):
        covered[first[twice] + ahead] = True
    sums = np.concatenate(([0], np.cumsum(covered)))

    not_break = np.ones(256, bool)
    not_break[10] = False
    lines = find_words(data, bounds, not_break)
    worded = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    starts, ends = lines.starts[worded], lines.ends[worded]
    owner = np.searchsorted(bounds, starts, "right") - 1
    _, earlier = _repeats(range_hashes(data.astype(np.uint64) + np.uint64(1), _LINE_BASE, starts, ends), owner)
    return {
        "n_words": words.counts,
        "word_chars": per_text(inside & ((data & 0xC0) != 0x80)),
        "n_symbols": per_text(SYMBOLS[data]),
        "n_dup_lines": np.bincount(owner[earlier], minlength=len(bounds) - 1),
        "n_repeat_words": sums[words.first[1:]] - sums[words.first[:-1]],
    }


def entropy_share(ids: np.ndarray) -> float:
    """Mean entropy of blocks of ``BLOCK`` tokens that cover the whole text, as a share
    of what as many different tokens would have.  The last block ends with the text, and
    a shorter text is one block."""
    size = min(BLOCK, len(ids))
    if size < 2:
        return 0.0
    whole = len(ids) // size * size
    blocks = ids[:whole].reshape(-1, size)
    if whole < len(ids):
        blocks = np.concatenate((blocks, ids[None, -size:]))
    blocks = np.sort(blocks, axis=1)
    new = np.ones(blocks.shape, bool)
    new[:, 1:] = blocks[:, 1:] != blocks[:, :-1]
    n = np.diff(np.append(np.flatnonzero(new), new.size))
    return float(1 - (n * np.log(n)).sum() / (new.size * np.log(size)))


def token_measures(ids: np.ndarray, chars: int, is_byte: np.ndarray, line_break: int) -> tuple[float, float, float]:
    """Characters for each token, share of tokens that are bytes, and ``entropy_share``."""
    if not len(ids):
        return 0.0, 0.0, 0.0
    return chars / len(ids), float((is_byte[ids] & (ids != line_break)).mean()), entropy_share(ids)


def measure_texts(docs: DataFrame, id_col: str, text_col: str, group_col: str, model_path: str | None) -> DataFrame:
    texts = docs.select(F.col(id_col).alias("id"), F.col(group_col).cast("string").alias("group"), F.col(text_col).alias("text"))
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))

    def run(batches):
        pieces = encoder(model.value)
        for batch in batches:
            for row, end, data, bounds in slices(batch.column(2)):
                found = count_words(data, bounds)
                texts = batch.column(2)[row:end].to_pylist()
                of = [token_measures(pieces.encode(t), len(t or ""), pieces.is_byte, pieces.byte_ids[10]) for t in texts]
                columns = [batch.column(0)[row:end], batch.column(1)[row:end]]
                columns += [pa.array(found[c].astype(np.int64)) for c in COUNTS]
                columns += [pa.array(x, pa.float64()) for x in zip(*of)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "group", *COUNTS, *MEASURES])

    kind = texts.schema["id"].dataType.simpleString()
    fields = [f"id {kind}", "group string", *(f"{c} long" for c in COUNTS), *(f"{m} double" for m in MEASURES)]
    return texts.mapInArrow(run, ", ".join(fields))


def judge_texts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_col: str = "lang",
    model_path: str | None = None,
) -> DataFrame:
    """Measures of every row of ``docs`` with ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than 50 words or if over half of them are
    in repeated three-word runs.  The bands of ``group_col``, a language or script,
    come from all of its texts that pass the base rules.  A row without a group may be
    in any language, so it has to fit the bands of one group, or those of all rows
    without a group.  Null texts count as empty.
    """
    few = F.col("n_words") < LEAST_WORDS
    repeated = 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    measured = stored(
        measure_texts(docs, id_col, text_col, group_col, model_path).withColumn("base_failed", few | repeated), "text-measures"
    )
    good = measured.where("not base_failed")
    middle = good.groupBy("group").agg(*[F.percentile_approx(m, 0.5, 1000).alias(f"{m}_mid") for m in MEASURES])
    good = good.join(middle, good["group"].eqNullSafe(middle["group"])).drop(middle["group"])
    widths = [F.percentile_approx(F.abs(F.col(m) - F.col(f"{m}_mid")), 0.5, 1000).alias(f"{m}_off") for m in MEASURES]
    limits = F.struct(*[f"{m}_{x}" for m in MEASURES for x in ("mid", "off")]).alias("limits")
    bands = good.groupBy("group", *[f"{m}_mid" for m in MEASURES]).agg(*widths).select("group", limits)
    bands = stored(bands, "bands")
    own = bands.where("group is not null").select("group", F.array("limits").alias("bands"))
    every = bands.agg(F.collect_list("limits").alias("bands")).select(F.lit(None).cast("string").alias("group"), "bands")
    bands = own.union(every)

    def fits(band: Column) -> Column:
        fit = F.lit(True)
        for m in MEASURES:
            least = F.lit(LEAST_BYTE_BAND) if m == "byte_share" else LEAST_BAND * band[f"{m}_mid"]
            width = F.greatest(BAND * band[f"{m}_off"], least)
            width *= 1 + SHORT / F.sqrt(F.greatest("n_words", F.lit(1)))
            fit &= F.abs(F.col(m) - band[f"{m}_mid"]) <= width
        return fit

    judged = measured.join(bands, measured["group"].eqNullSafe(bands["group"]), "left").drop(bands["group"])
    judged = judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.exists("bands", fits), F.lit(True)))
    columns = ["id", *COUNTS, "base_failed", "kept", "group", *MEASURES]
    return judged.select(columns).withColumnsRenamed({"id": id_col, "group": group_col})
