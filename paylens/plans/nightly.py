"""The scheduled refresh of every revenue table from the feeds.

One run validates the inputs, then builds and writes, in dependency order,
the current payments, the quarantine, the merged users table, the factor
table, both ledgers and the monthly KPIs.  Downstream tables are computed
from the written current payments, so the feed is deduplicated once.

Each run writes into a folder of its own; the run becomes visible only
when every table is written, by atomically replacing a small pointer file
that names the run.  A failed run therefore leaves the previously
published tables readable and unchanged, and readers always see one
consistent set of tables.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators import factors, feed, ledger, reports, users
from paylens.schemas import PAYMENTS_SCHEMA, USER_UPDATES_SCHEMA, USERS_SCHEMA
from paylens.sources import load_tables
from paylens.sources.published import publish, published_run, read_published
from paylens.sources.scratch import scratch_root

# Tables written by a run, in dependency order.
TABLES = [
    "ingest_payments",
    "payment_quarantine",
    "upsert_paid_users",
    "revenue_factors",
    "revenue_ledger",
    "delta_ledger",
    "monthly_kpis",
]


__all__ = ["nightly_revenue_refresh", "published_run", "read_published", "refresh_revenue_tables"]


class InputValidationError(ValueError):
    """The inputs break a promise the revenue tables rely on."""


def validate_inputs(payments: DataFrame, users_df: DataFrame, updates: DataFrame) -> None:
    """Check schemas and key promises before anything is written.

    Payments need a payment id and an arrival time on every row; users
    need a unique, non-NULL id; changes need a user, a time and a delete
    flag.  Each check is one aggregation pass over its table.
    """
    for name, df, schema in (
        ("game_payments", payments, PAYMENTS_SCHEMA),
        ("paid_users", users_df, USERS_SCHEMA),
        ("paid_user_updates", updates, USER_UPDATES_SCHEMA),
    ):
        got = [(f.name, f.dataType) for f in df.schema.fields]
        want = [(f.name, f.dataType) for f in schema.fields]
        if got != want:
            raise InputValidationError(f"{name} has columns {got}, expected {want}")
    bad = payments.agg(
        F.count(F.when(F.col("payment_id").isNull() | F.col("loaded_at").isNull(), 1)).alias("n")
    ).first()["n"]
    if bad:
        raise InputValidationError(f"game_payments has {bad} rows without payment_id or loaded_at")
    u = users_df.agg(
        F.count(F.when(F.col("user_id").isNull(), 1)).alias("nulls"),
        (F.count("user_id") - F.count_distinct("user_id")).alias("repeats"),
    ).first()
    if u["nulls"] or u["repeats"]:
        raise InputValidationError(f"paid_users has {u['nulls']} NULL and {u['repeats']} repeated user ids")
    bad = updates.agg(
        F.count(
            F.when(F.col("user_id").isNull() | F.col("updated_at").isNull() | F.col("deleted").isNull(), 1)
        ).alias("n")
    ).first()["n"]
    if bad:
        raise InputValidationError(f"paid_user_updates has {bad} rows without user, time or delete flag")


def refresh_revenue_tables(spark: SparkSession, folder: str, root: str, run_id: str | None = None) -> DataFrame:
    """Run the refresh over the inputs in ``folder`` into ``root``.

    Returns one row per written table with its row count, read back from
    the written files.
    """
    run_id = run_id or uuid.uuid4().hex
    t = load_tables(spark, folder)
    validate_inputs(t.payments, t.users, t.user_updates)
    run_dir = os.path.join(root, f"run={run_id}")

    def write(name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(run_dir, name)
        df.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)

    current = write("ingest_payments", feed.current_payments(t.payments))
    write("payment_quarantine", feed.quarantine_beside(t.payments, current))
    write("upsert_paid_users", users.upsert_paid_users(t.users, t.user_updates))
    write("revenue_factors", factors.build_factors(current, t.users, "wrapped"))
    write("revenue_ledger", ledger.build_ledger(current, t.users, "whole"))
    write("delta_ledger", ledger.build_ledger(current, t.users, "delta"))
    write("monthly_kpis", reports.monthly_kpis(current))
    publish(spark, root, run_id)
    counts = [(name, spark.read.parquet(os.path.join(run_dir, name)).count()) for name in TABLES]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def nightly_revenue_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Refresh every revenue table under ``root``, by default in the session's shared
    folder, in place of the last run, and report the row counts."""
    return refresh_revenue_tables(spark, folder, root or os.path.join(scratch_root(spark), "tables", "nightly"))
