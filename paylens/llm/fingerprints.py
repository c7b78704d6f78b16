"""Document fingerprints by one-permutation MinHash, in DataFrame functions.

Every word shingle is hashed once.  The top bits of the hash choose one of 128
bins and each bin keeps its smallest hash.  An empty bin borrows the value of
another bin, drawn at random but alike for all texts, so that the share of equal
bins still estimates the overlap of the sets.  A fingerprint holds the low eight
bits of each bin.
"""

from __future__ import annotations

import json
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.mixing import WHITE_SPACE

BINS = 128
BIN_SHIFT = 57
SHINGLE = 5
CHANCE = 2.0**-8
#: Marks an empty bin beside the eight bits of a value.
EMPTY = 256
#: Odd factors and shifts that lead from an empty bin to the bins it tries first.
PROBES = ((37, 11), (73, 58), (101, 97), (59, 30), (115, 76), (21, 119))


def _bin(h: Column) -> Column:
    return F.shiftrightunsigned(h, BIN_SHIFT)


def with_fingerprint(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add the fingerprint of a text column as sixteen 64-bit numbers.

    A text of fewer than five words is one shingle.  A null or wordless text has
    an empty array.  Equal texts have equal fingerprints.
    """
    words = F.transform(F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), ""), lambda w: F.xxhash64(w))
    n = F.size("_words")
    starts = F.sequence(F.lit(1), F.greatest(n - (SHINGLE - 1), F.lit(1)))
    runs = F.transform(starts, lambda i: F.xxhash64(F.slice("_words", i, SHINGLE)))
    shingles = F.when(n > 0, runs).otherwise(F.array().cast("array<long>"))
    smallest = F.filter("_sorted", lambda h, i: (i == 0) | (_bin(h) != _bin(F.get("_sorted", i - 1))))
    every = F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long"))
    own = F.transform("_least", lambda h: _bin(h) * 512 + h.bitwiseAND(255))
    empty = F.transform(F.array_except(every, F.transform("_least", _bin)), lambda b: b * 512 + EMPTY)

    def borrowed(b: Column) -> Column:
        """The first occupied bin in an order drawn for bin ``b``: a few direct
        looks, then a search through all occupied bins."""
        looks = [F.get("_slots", (b * a + c).bitwiseAND(BINS - 1).cast("int")) for a, c in PROBES]
        drawn = F.transform("_least", lambda h: F.xxhash64(b, _bin(h)).bitwiseAND(-256).bitwiseOR(h.bitwiseAND(255)))
        return F.coalesce(*[F.when(x.bitwiseAND(EMPTY) == 0, x) for x in looks], F.array_min(drawn))

    filled = F.transform("_slots", lambda x, b: F.when(x.bitwiseAND(EMPTY) == 0, x).otherwise(borrowed(b)))

    def pack(k: int) -> Column:
        part = F.slice("_bins", k * 8 + 1, 8)
        return F.aggregate(part, F.lit(0).cast("long"), lambda acc, v: F.shiftleft(acc, 8).bitwiseOR(v.bitwiseAND(255)))

    packed = F.array(*[pack(k) for k in range(BINS // 8)])
    return (
        df.withColumn("_words", words)
        .withColumn("_sorted", F.sort_array(shingles))
        .withColumn("_least", smallest)
        .withColumn("_slots", F.sort_array(F.concat(own, empty)))
        .withColumn("_bins", filled)
        .withColumn(out, F.when(F.size("_least") > 0, packed).otherwise(F.array().cast("array<long>")))
        .drop("_words", "_sorted", "_least", "_slots", "_bins")
    )


def as_text(fingerprint: str) -> Column:
    """A fingerprint as 256 hexadecimal digits; empty for a text without words."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda p: F.lpad(F.hex(p), 16, "0")), ""))


def likeness(a: str, b: str) -> Column:
    """Estimated overlap of two texts' shingles, from 0 to 1, corrected for bins
    that agree by chance.  Two texts without words are alike, one is unlike any
    text with words."""

    def different(x: Column, y: Column) -> Column:
        z = x.bitwiseXOR(y)
        for by in (4, 2, 1):
            z = z.bitwiseOR(F.shiftrightunsigned(z, by))
        return F.bit_count(z.bitwiseAND(0x0101010101010101))

    unequal = F.aggregate(F.zip_with(a, b, different), F.lit(0), lambda acc, x: acc + x)
    near = F.greatest(F.lit(0.0), (1 - unequal / BINS - CHANCE) / (1 - CHANCE))
    return F.when((F.size(a) == 0) | (F.size(b) == 0), (F.size(a) == F.size(b)).cast("double")).otherwise(near)


def _constant(values: list, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(values, default=str)), kind)


def place(x: Column, cuts: list, kind: str) -> Column:
    """How many of the sorted ``cuts`` are at most ``x``, by looking first for its row
    in a square of cuts."""
    if not cuts:
        return F.lit(0)
    upto = lambda some: F.size(F.filter(some, lambda c: c <= x))
    width = isqrt(len(cuts)) + 1
    rows = [cuts[at : at + width] for at in range(0, len(cuts), width)]
    row = upto(_constant([r[0] for r in rows[1:]], f"array<{kind}>"))
    return row * width + upto(F.get(_constant(rows, f"array<array<{kind}>>"), row))


def with_next(
    df: DataFrame, id_col: str, columns: dict[str, str], rows_per_block: int = 1024, most_blocks: int = 1 << 16
) -> DataFrame:
    """Add columns of the row that follows in the order of ``id_col``; the first
    row follows the last.  ``columns`` maps columns to the names they get.

    Rows are sorted in blocks of consecutive ids.  Each block also gets a copy of
    the first row of the next, so that no order over the whole table is needed.  There
    are at most ``most_blocks``, so larger tables have larger blocks and no larger plan.
    Ids are numbers.  Rows without an id come first, and rows that share an id stand in
    the order of their other columns.
    """
    ids, kind = df.select(F.col(id_col).alias("id")), df.schema[id_col].dataType.simpleString()
    blocks = min(max(1, ids.count() // rows_per_block), most_blocks)
    cuts = ids.select(F.percentile_approx("id", [i / blocks for i in range(1, blocks)] or [0.5], 10 * blocks + 100)).first()[0]
    found = place(F.col("id"), sorted(set(cuts or [])), kind).alias("block")
    firsts = ids.where("id is not null").groupBy(found).agg(F.min("id")).collect()
    firsts = sorted(r[1] for r in firsts)[1:]
    has_null = not ids.where("id is null").isEmpty()
    lowest = ids.agg(F.min("id")).first()[0]

    x = F.col(id_col)
    block = place(x, firsts, kind)
    copies = [F.array(F.struct(block.alias("block"), F.lit(0).alias("copy")))]
    if firsts:
        begins = F.get(_constant(firsts, f"array<{kind}>"), block - 1) == x
        copies.append(F.when(begins, F.array(F.struct((block - 1).alias("block"), F.lit(1).alias("copy")))))
    first_of_all = x.isNull() if has_null else x == F.lit(lowest)
    copies.append(F.when(first_of_all, F.array(F.struct(F.lit(len(firsts)).alias("block"), F.lit(1).alias("copy")))))
    empty = F.array().cast("array<struct<block:int,copy:int>>")
    order = Window.partitionBy("_at.block").orderBy("_at.copy", F.col(id_col).asc_nulls_first(), *columns)
    return (
        df.withColumn("_at", F.explode(F.concat(*[F.coalesce(c, empty) for c in copies])))
        .withColumns({new: F.lead(old).over(order) for old, new in columns.items()})
        .where("_at.copy = 0")
        .drop("_at")
    )


def edit_resistance(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How fingerprints respond to an edit, for every document.

    The last quarter of each text is replaced by the beginning of the next
    document.  ``near_edited`` compares the fingerprints before and after, and
    ``near_next`` those of the two neighbours.  Null texts count as empty.
    """
    texts = docs.select(F.col(id_col).alias(id_col), F.coalesce(text_col, F.lit("")).alias("_text"))
    marked = with_fingerprint(texts, "_text", "_print")
    pairs = with_next(marked, id_col, {"_text": "_next", "_print": "_next_print"})
    pairs = pairs.withColumn("n_chars", F.length("_text").cast("long"))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.left("_text", F.col("n_chars").cast("int") - quarter), F.left("_next", quarter))
    pairs = pairs.withColumn("_edited", edited).drop("_text", "_next")
    both = with_fingerprint(pairs, "_edited", "_edited_print")
    return both.select(
        id_col,
        "n_chars",
        F.sha2("_edited", 256).alias("edited_sha256"),
        as_text("_print").alias("fingerprint"),
        as_text("_edited_print").alias("edited_fingerprint"),
        likeness("_print", "_edited_print").alias("near_edited"),
        likeness("_print", "_next_print").alias("near_next"),
    )
