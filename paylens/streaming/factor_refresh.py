"""Incremental refresh of the revenue factor table from newly arrived
payments.

Each slice of the feed (a micro-batch of a stream, so a stopped refresh
resumes after the last committed slice) is merged into the versions table.
Factor rows are then recomputed only for the affected users and merged
into the stored table by (user_id, payment_month), replacing and deleting
rows as needed:

* users with a payment that started or stopped being current;
* when the data set's horizon moves, users whose last paid month is the
  old or the new horizon: their padding row, churn month and lifetime
  depend on it.  Users who stopped earlier are unaffected, because their
  padding month and lifetime do not involve the horizon.

The stored factors are partitioned by a hash bucket of the user, so a slice
reads and rewrites only the buckets of affected users.  A per-user table of
last paid months gives the earlier horizon (its maximum).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from paylens.operators.factors import FULL_LIFETIME_COLUMNS, factor_monthly_revenue, factor_rows_from_monthly
from paylens.schemas import PAYMENTS_SCHEMA
from paylens.streaming.feed import bucket_of, version_changes
from paylens.streaming.partitions import (
    BatchCache,
    distinct_values,
    for_each_batch,
    read_live,
    read_partitions,
    replace_partitions,
)

BUCKET = "user_bucket"
LAST_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("last_paid_month", T.DateType()),
        T.StructField(BUCKET, T.IntegerType()),
    ]
)
REFRESH_COLUMNS = FULL_LIFETIME_COLUMNS


def _paths(root: str) -> dict[str, str]:
    return {k: os.path.join(root, k) for k in ("versions", "last_paid", "factors")}


def _with_bucket(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, bucket_of(F.col("user_id"), buckets))


def _factor_schema(spark: SparkSession) -> T.StructType:
    empty = spark.createDataFrame([], PAYMENTS_SCHEMA)
    rows = factor_rows_from_monthly(factor_monthly_revenue(empty), "wrapped", F.lit(None).cast("date"))
    return T.StructType(
        [rows.select(*REFRESH_COLUMNS).schema[c] for c in REFRESH_COLUMNS] + [T.StructField(BUCKET, T.IntegerType())]
    )


def refresh_slice(batch: DataFrame, root: str, buckets: int) -> None:
    """Merge one slice of the feed into the stored factor table."""
    spark = batch.sparkSession
    paths = _paths(root)
    cache = BatchCache()
    try:
        changes = version_changes(batch, paths["versions"], buckets, cache)
        changed_users = cache.keep(_with_bucket(changes.touched(F.col("user_id")), buckets))
        touched = distinct_values(changed_users, BUCKET)
        if not touched:
            changes.commit()
            return
        # Far fewer rows than payments, and all that the factors need.
        monthly = cache.keep(factor_monthly_revenue(changes.current(cache)))

        old_horizon = read_live(spark, paths["last_paid"], LAST_SCHEMA, BUCKET).agg(F.max("last_paid_month")).first()[0]
        last = monthly.groupBy("user_id").agg(F.max("payment_month").alias("last_paid_month"))
        last = cache.keep(_with_bucket(last, buckets))
        new_horizon = last.agg(F.max("last_paid_month")).first()[0]

        affected = changed_users
        if old_horizon != new_horizon:
            edges = [h for h in (old_horizon, new_horizon) if h is not None]
            at_edge = last.filter(F.col("last_paid_month").isin(edges)).select("user_id", BUCKET)
            affected = cache.keep(affected.unionByName(at_edge).distinct())
        affected_buckets = distinct_values(affected, BUCKET)

        horizon = F.lit(new_horizon).cast("date")
        changed = monthly.join(affected.select("user_id"), "user_id", "left_semi")
        fresh = factor_rows_from_monthly(changed, "wrapped", horizon).select(*REFRESH_COLUMNS)
        fresh = _with_bucket(fresh, buckets)
        factor_schema = _factor_schema(spark)
        kept = read_partitions(spark, paths["factors"], factor_schema, BUCKET, affected_buckets).join(
            affected.select("user_id"), "user_id", "left_anti"
        )
        merged = kept.unionByName(fresh.select(*factor_schema.fieldNames()))
        replace_partitions(merged, paths["factors"], BUCKET, affected_buckets)
        # What the next batch compares with comes last, so that this one can run again.
        new_last = last.filter(F.col(BUCKET).isin(touched)).select(*LAST_SCHEMA.fieldNames())
        replace_partitions(new_last, paths["last_paid"], BUCKET, touched)
        changes.commit()
    finally:
        cache.release()


def start_factor_refresh(stream: DataFrame, root: str, checkpoint: str, buckets: int = 64) -> StreamingQuery:
    """Start refreshing the factor table under ``root`` from the feed
    stream; each micro-batch is one slice."""
    return (
        for_each_batch(stream, lambda df, _batch_id: refresh_slice(df, root, buckets))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_factors(spark: SparkSession, root: str) -> DataFrame:
    """The stored factor table after the slices processed so far."""
    return read_live(spark, _paths(root)["factors"], _factor_schema(spark), BUCKET).drop(BUCKET)
