"""Makes a training corpus from raw documents.

Each stage is a function of (spark, docs, folder) and returns a DataFrame.  The
result of a stage is written before the next one reads it.  All but the last return
the columns of the documents, whatever they are called.

Rows without a text or without a letter go in the first stage, as they have no
language.  Rows that share an id, or have none, stay apart: only near copies with
different ids are dropped, and each row takes part in the mixture.  An empty table stays
empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.llm.language import keep_known_languages, learn_languages
from paylens.llm.mixing import mixed_documents
from paylens.llm.near_duplicates import drop_near_duplicates
from paylens.llm.passages import remove_repeated_passages
from paylens.llm.tokens import encode_texts
from paylens.sources.scratch import stored
from paylens.sources.tables import table_path


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is in one of the languages that the documents name."""
    return keep_known_languages(docs, learn_languages(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id."""
    return drop_near_duplicates(docs)


def without_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one has."""
    return remove_repeated_passages(docs, counts=())


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the order of the mixture, as often as it takes them."""
    return mixed_documents(docs)


def tokenised(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the ids of their text."""
    return encode_texts(docs)


STAGES = [
    ("language", known_languages),
    ("near copies", without_near_copies),
    ("repeated passages", without_passages),
    ("source mixture", mixed_sources),
    ("token ids", tokenised),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
