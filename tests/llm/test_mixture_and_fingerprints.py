import hashlib

from pyspark.sql import functions as F

from paylens.llm.fingerprints import edit_resistance, with_next
from paylens.llm.mixing import document_sizes, mix_sources, mixed_documents
from tests.llm.rows import documents, odd_texts


def test_fingerprints_of_edited_texts(spark):
    texts = odd_texts()
    found = {r.doc_id: r for r in edit_resistance(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        n = len(text) // 4
        edited = text[: len(text) - n] + after[:n]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= found[i].near_edited <= 1 and 0 <= found[i].near_next <= 1
    assert found[0].fingerprint == found[1].fingerprint and found[0].near_next == 1
    assert found[9].near_edited > 0.5 > found[9].near_next


def test_mixture_meets_its_targets(spark):
    docs = documents(spark, odd_texts() * 12)
    mixture, sizes = mix_sources(docs)
    taken = mixture.groupBy("row", "copy").agg(F.sum(F.col("end_word") - F.col("first_word")).alias("taken"))
    rows = sizes.join(taken, ["row", "copy"], "left").fillna(0, ["taken"]).collect()
    assert len(rows) == docs.count() and all(r.taken <= 2 * r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert own[0].source_size == sum(r["size"] for r in own)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = document_sizes(mixed, "doc_id", "text", "source").agg(F.sum("size")).first()[0]
    assert abs(words - sum(r.taken for r in rows)) <= 1
    assert mixed_documents(docs.where("false")).count() == 0


def test_next_rows_over_many_blocks(spark):
    ids = [i * i - 500 for i in range(300)]
    rows = spark.createDataFrame([(i, f"t{i}") for i in reversed(ids)], "id long, text string").repartition(4)
    plans = []
    for most in (1, 7, 75):
        found = with_next(rows, "id", {"text": "next"}, rows_per_block=4, most_blocks=most)
        assert {r.id: r.next for r in found.collect()} == {i: f"t{after}" for i, after in zip(ids, ids[1:] + ids[:1])}
        plans.append(found._jdf.queryExecution().optimizedPlan().toString().count("lambdafunction"))
    assert plans[1] == plans[2]
    assert with_next(rows.where("false"), "id", {"text": "next"}).count() == 0
