"""Ready-to-run jobs over the text tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.byte_pairs import count_tokens
from paylens.llm.centroids import cluster_vectors
from paylens.llm.fertility import judge_texts
from paylens.llm.fingerprints import edit_resistance
from paylens.llm.html_blocks import extract_main_text, train_labeller
from paylens.llm.language import identify_languages, learn_languages
from paylens.llm.mixing import WHITE_SPACE, mix_sources
from paylens.llm.near_duplicates import near_duplicate_groups
from paylens.llm.passages import remove_repeated_passages
from paylens.llm.quality import learn_quality, score_quality
from paylens.llm.tokens import encode_texts
from paylens.llm.urls import ALLOW, BLOCK, Rule, filter_urls
from paylens.sources.tables import table_path

#: Sites and sections that are always taken or left out.
SITE_RULES = (
    Rule("org/", ALLOW), Rule("example.org/es/", BLOCK), Rule("example.org/en/1", BLOCK), Rule("com/fr/", ALLOW), Rule("com/de/", BLOCK),
)
#: A document is taken as good from this score on.
GOOD_QUALITY = 0.3
#: Tokens that fit into a training sequence.
SEQUENCE_TOKENS = 512


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part that models don't learn from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == part


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = identify_languages(docs, learn_languages(docs.where(~_held_out(4, 2))))
    return found.select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score", "accepted")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Component and shingle count of every document, on four-word shingles."""
    return near_duplicate_groups(_table(spark, folder, "documents"), shingle=4)


def fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document before and after an edit of its last quarter."""
    return edit_resistance(_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mixture takes of every document."""
    mixture, sizes = mix_sources(_table(spark, folder, "documents").select("doc_id", "text", "source"))
    taken = mixture.groupBy("row", "copy").agg(F.sum(F.col("end_word") - F.col("first_word")).alias("taken"))
    return sizes.join(taken, ["row", "copy"], "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page's address is allowed, by site rules and general patterns."""
    return filter_urls(_table(spark, folder, "pages"), list(SITE_RULES))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of every document's text in the public SentencePiece vocabulary."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return encode_texts(docs).select("doc_id", F.size("ids").alias("n_tokens"), "ids")


def passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stay when repeated passages are removed."""
    kept = remove_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = _table(spark, folder, "pages")
    return extract_main_text(pages, train_labeller(pages)).withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", "quality").where(~_held_out(5, 0))
    hashed = docs.withColumn("text_hash", F.xxhash64("text"))
    scores = score_quality(docs, learn_quality(hashed.join(labels, "doc_id"), hash_col="text_hash"))
    good = (F.col("score") >= GOOD_QUALITY).cast("int")
    return scores.select("doc_id", _held_out(5, 0).alias("held_out"), "score", good.alias("predicted"))


def tokeniser_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts, tokeniser measures and verdict of every document."""
    return judge_texts(_table(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding vector, with a digest of its centroid."""
    found = cluster_vectors(_table(spark, folder, "embeddings"))
    digest = F.sha2(F.array_join("centroid", ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document in the byte-level vocabulary, and whether they pass a
    training sequence."""
    counted = count_tokens(_table(spark, folder, "documents"))
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)
