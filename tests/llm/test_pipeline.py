import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import documents, odd_texts, sentence

#: Names that the stages use inside, and others that a table may well have.
NAMES = ("id", "row", "copy", "slot", "end", "size", "spots", "spots_id", "n_words", "n_removed", "_words", "node", "accepted", "ids")


def corpus(spark):
    """Made-up documents in two languages, with odd, repeated and nameless rows."""
    draw = random.Random(3)
    texts = odd_texts() + [sentence(draw, lang, 80) for lang in ("aa", "bb") for _ in range(15)]
    docs = documents(spark, texts).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "aa").otherwise("bb"))
    same_id = docs.where("doc_id = 20").withColumn("text", F.lit(sentence(draw, "aa", 70)))
    nameless = docs.where("doc_id = 21").withColumn("doc_id", F.lit(None).cast("long"))
    for name in NAMES:
        docs, same_id, nameless = (d.withColumn(name, F.lit(1)) for d in (docs, same_id, nameless))
    return docs.union(same_id).union(nameless).union(docs.where("doc_id = 22"))


def test_every_stage_keeps_odd_rows_and_clashing_columns(spark, tmp_path):
    docs = corpus(spark)
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        docs.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
        if name == "repeated passages":
            before = docs
        if name == "source mixture":
            rows = lambda d: {(r.doc_id, r.source, (r.text or "").split(" ")[0]) for r in d.where("text != ''").collect()}
            assert rows(docs) <= rows(before) and len(rows(docs)) > 0.6 * len(rows(before))
    assert docs.where("size(ids) = 0 and text != ''").count() == 0 and docs.count() > 0


def test_whole_pipeline_on_a_folder(spark, tmp_path):
    corpus(spark).write.parquet(str(tmp_path / "full/documents.parquet"))
    corpus(spark).where("false").write.parquet(str(tmp_path / "empty/documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "full")).count() > 0
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).count() == 0
