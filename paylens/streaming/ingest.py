"""Continuous ingestion of the payment feed into the current payments
table and its quarantine (see :mod:`paylens.streaming.feed`)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paylens.streaming.feed import version_changes, read_current_payments, read_quarantine
from paylens.streaming.partitions import BatchCache, for_each_batch


def start_payment_ingest(
    stream: DataFrame, root: str, checkpoint: str, buckets: int = 64, available_now: bool = True
) -> StreamingQuery:
    """Start the ingestion job writing the versions table under ``root``.

    Each micro-batch upserts its newest versions by ``payment_id``; a later
    correction replaces an earlier version even across batches, and a copy
    changes nothing.  A micro-batch writes at most ``buckets`` files.  Progress
    is kept in ``checkpoint``.
    """
    versions = os.path.join(root, "versions")

    def merge(batch: DataFrame, _batch_id: int) -> None:
        cache = BatchCache()
        try:
            version_changes(batch, versions, buckets, cache).commit()
        finally:
            cache.release()

    writer = for_each_batch(stream, merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested_payments(spark: SparkSession, root: str) -> DataFrame:
    """The current payments written by :func:`start_payment_ingest`."""
    return read_current_payments(spark, os.path.join(root, "versions"))


def read_ingest_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The rejected latest versions written by :func:`start_payment_ingest`."""
    return read_quarantine(spark, os.path.join(root, "versions"))
