"""Scans of the three input tables with explicit schemas.

Reading with a declared schema avoids a schema-inference pass and makes a
drifted file fail loudly instead of silently changing column types.  The
scans are plain Parquet reads, so Catalyst pushes filters and column
pruning down to them.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paylens.schemas import PAYMENTS_SCHEMA, USER_UPDATES_SCHEMA, USERS_SCHEMA

PAYMENTS_TABLE = "game_payments"
USERS_TABLE = "paid_users"
USER_UPDATES_TABLE = "paid_user_updates"


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_payments(spark: SparkSession, path: str) -> DataFrame:
    """The raw payment feed: every delivered row, copies and corrections."""
    return _read(spark, path, PAYMENTS_SCHEMA)


def read_users(spark: SparkSession, path: str) -> DataFrame:
    """The paid users snapshot, one row per user."""
    return _read(spark, path, USERS_SCHEMA)


def read_user_updates(spark: SparkSession, path: str) -> DataFrame:
    """The change feed of the paid users table."""
    return _read(spark, path, USER_UPDATES_SCHEMA)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


@dataclass(frozen=True)
class InputTables:
    """The three raw inputs, lazily scanned."""

    payments: DataFrame
    users: DataFrame
    user_updates: DataFrame


def load_tables(spark: SparkSession, folder: str) -> InputTables:
    """Scan the inputs stored as Parquet under ``folder``."""
    return InputTables(
        payments=read_payments(spark, table_path(folder, PAYMENTS_TABLE)),
        users=read_users(spark, table_path(folder, USERS_TABLE)),
        user_updates=read_user_updates(spark, table_path(folder, USER_UPDATES_TABLE)),
    )
