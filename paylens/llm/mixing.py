"""Mixing the sources of a corpus to target weights.

Each source's documents stand in a shuffled row that is cut into blocks of
equal word counts.  A schedule of slots decides which source gives the next
block: the points of the golden-ratio sequence fall evenly into the unit
interval, of which each source owns a part as long as its share.  Every stretch
of the mixture, long or short, therefore holds the sources close to their
weights.  A source's n-th slot takes its n-th block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.columns import unused_names
from paylens.llm.running import with_offset
from paylens.sources.scratch import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
#: Words of the mixture for each word of the corpus.
SHARE = 1.5
#: How often one document may appear.
MOST_REPEATS = 2
BLOCK_WORDS = 1024
#: Documents of a source are put in order in chunks of about so many words.
CHUNK_WORDS = 1 << 20
SLOTS_PER_CHUNK = 16384
CELLS = 4096
#: 2**32 times the golden ratio's fraction.
GOLDEN = 2654435769


def golden_point(i: Column) -> Column:
    """The i-th point of the golden-ratio sequence, in whole steps of 2**-32;
    the two halves of ``i`` are multiplied apart to stay within 64 bits."""
    low, high = F.pmod(i, F.lit(1 << 16)), F.pmod(F.shiftright(i, 16), F.lit(1 << 16))
    return F.pmod(low * GOLDEN + high * (GOLDEN * 65536 % 2**32), F.lit(1 << 32)) / F.lit(2.0**32)


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, repeats: int = MOST_REPEATS) -> DataFrame:
    """Words that the mixture should take of each source.

    Sources in code point order, null last, weigh ``weights`` in turn.  A target
    stops at ``repeats`` times its source's size, and the rest is shared among
    the others by weight.  Filling all sources at one level does the same: the
    level is the highest that any source reaches when those that fill up before
    it are full.  The windows hold one row for each source.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    pattern = F.array(*[F.lit(w) for w in weights])
    table = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", number)
        .withColumn("weight", F.get(pattern, F.pmod(F.col("source_no") - 1, F.lit(len(weights)))))
        .withColumn("most", F.col("source_size") * repeats)
    )
    by_fill = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    full = F.coalesce(F.sum("most").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(1))
    return (
        table.withColumn("level", (F.sum("source_size").over(everything) * share - full) / open_weight)
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least(F.col("most").cast("double"), F.col("weight") * F.col("level")))
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("blocks", F.ceil(F.col("quota") / BLOCK_WORDS).cast("long"))
        .select("source", "source_no", "source_size", "target", "quota", "blocks")
    )


def source_schedule(targets: DataFrame) -> DataFrame:
    """``(slot, source_no, block)``: the source and the block of each slot.

    Points find their source through cells of the unit interval, an equality
    join.  The sequence may give a source a few slots fewer than it has blocks;
    those blocks come at the end.
    """
    spark = targets.sparkSession
    slots = targets.agg(F.coalesce(F.sum("blocks"), F.lit(0))).first()[0]
    upper = F.sum("blocks").over(Window.orderBy("source_no")) / F.lit(max(slots, 1))
    parts = targets.select("source_no", "blocks", upper.alias("upper"))
    parts = parts.where("blocks > 0").withColumn("lower", F.col("upper") - F.col("blocks") / F.lit(max(slots, 1)))
    first, last = F.floor(F.col("lower") * CELLS), F.least(F.floor(F.col("upper") * CELLS), F.lit(CELLS - 1))
    cells = parts.withColumn("cell", F.explode(F.sequence(first, last)))
    points = spark.range(slots).select(F.col("id").alias("slot"), golden_point(F.col("id") + 1).alias("point"))
    given = (
        points.withColumn("cell", F.floor(F.col("point") * CELLS))
        .join(cells, "cell")
        .where("point >= lower and point < upper")
        .select("slot", "source_no", F.floor(F.col("slot") / SLOTS_PER_CHUNK).alias("chunk"), F.lit(1).alias("one"))
    )
    ranked = stored(with_offset(given, "source_no", "chunk", ["slot"], "one", "block"), "slots")
    reached = ranked.groupBy("source_no").agg(F.count("*").alias("given"))
    late = (
        targets.join(reached, "source_no", "left")
        .withColumn("given", F.coalesce("given", F.lit(0)))
        .where("given < blocks")
        .withColumn("block", F.explode(F.sequence("given", F.col("blocks") - 1)))
        .select(F.lit(slots).alias("slot"), "source_no", "block")
    )
    kept = ranked.join(targets.select("source_no", "blocks"), "source_no").where("block < blocks")
    return kept.select("slot", "source_no", "block").union(late)


def row_key(docs: DataFrame) -> Column:
    """128 bits that tell different rows apart, whether or not they share an id."""
    hashed = [F.col(f.name) for f in docs.schema if "map<" not in f.dataType.simpleString()]
    return F.struct(F.xxhash64(F.lit(1), *hashed).alias("a"), F.xxhash64(F.lit(2), *hashed).alias("b"))


def document_sizes(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """``(row, copy, id, source, size)`` for every row of ``docs``; equal rows have one
    ``row`` and are numbered by ``copy``."""
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    source = F.col(source_col).cast("string")
    rows = docs.select(row_key(docs).alias("row"), F.col(id_col).alias("id"), source.alias("source"), words.alias("size"))
    copies = rows.groupBy("row", "id", "source", "size").agg(F.count("*").alias("copies"))
    return copies.select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"), "id", "source", "size")


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 1
) -> tuple[DataFrame, DataFrame]:
    """The mixture and the documents it was made from.

    The first table has ``(slot, row, copy, pass, first_word, end_word)``: slots in
    order make up the mixture, each with runs of words of some documents.  The
    second has ``(row, copy, id, source, size, source_size, target)`` for each
    document.  Every row is a document of its own, also where rows share an id or have
    none; ``row`` and ``copy`` name it.  Null texts and wordless texts are never taken.
    The same input and seed give the same mixture.
    """
    sizes = stored(document_sizes(docs, id_col, text_col, source_col), "sizes")
    targets = stored(source_targets(sizes), "source-targets")
    sized = stored(sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"]), "sized")

    chunks = F.ceil(F.col("source_size") / CHUNK_WORDS)
    draw = F.xxhash64("row", "copy", F.lit(seed))
    taken = sized.where("size > 0 and quota > 0").withColumn("draw", draw)
    taken = taken.withColumn("chunk", F.floor(F.shiftrightunsigned("draw", 11) / F.lit(2.0**53) * chunks))
    placed = with_offset(taken, "source_no", "chunk", ["draw", "row", "copy"], "size", "start")

    passes = F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1))).alias("pass")
    runs = (
        placed.select("row", "copy", "source_no", "source_size", "size", "quota", "start", passes)
        .withColumn("start", F.col("start") + F.col("pass") * F.col("source_size"))
        .withColumn("end", F.least(F.col("start") + F.col("size"), "quota"))
        .where("start < end")
        .withColumn(
            "block",
            F.explode(F.sequence(F.floor(F.col("start") / BLOCK_WORDS), F.floor((F.col("end") - 1) / BLOCK_WORDS))),
        )
        .withColumn("first_word", F.greatest("start", F.col("block") * BLOCK_WORDS) - F.col("start"))
        .withColumn("end_word", F.least("end", (F.col("block") + 1) * BLOCK_WORDS) - F.col("start"))
    )
    mixture = runs.join(source_schedule(targets), ["source_no", "block"])
    return mixture.select("slot", "row", "copy", "pass", "first_word", "end_word"), sized.select(
        "row", "copy", "id", "source", "size", "source_size", "target"
    )


def mixed_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **settings
) -> DataFrame:
    """The mixture as documents in the order of the schedule, with the columns
    of ``docs``.  A document taken twice comes twice.  Where a source's target
    ends inside a document, the words up to there are kept, joined by spaces."""
    mixture, sizes = mix_sources(docs, id_col, text_col, source_col, **settings)
    # Two plain columns name a row: a struct read from a table would be cast for the join,
    # and the texts shuffled once more.
    a, b, slot, end, size = unused_names(docs, "a", "b", "slot", "end", "size")
    plan = mixture.groupBy("row", "copy", "pass").agg(F.min("slot").alias("slot"), F.max("end_word").alias("end"))
    plan = plan.join(sizes.select("row", "copy", "size"), ["row", "copy"])
    plan = stored(plan.select("row.a", "row.b", "slot", "end", "size"), "mixture").toDF(a, b, slot, end, size)
    words = F.array_remove(F.split(text_col, WHITE_SPACE), "")
    cut = F.array_join(F.slice(words, 1, F.col(end).cast("int")), " ")
    return (
        docs.withColumns({a: row_key(docs)["a"], b: row_key(docs)["b"]}).dropDuplicates([a, b]).join(plan, [a, b])
        .withColumn(text_col, F.when(F.col(end) < F.col(size), cut).otherwise(F.col(text_col)))
        .repartitionByRange(slot, a, b)
        .sortWithinPartitions(slot, a, b)
        .select(*docs.columns)
    )
