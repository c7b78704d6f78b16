"""Explicit schemas of the input tables and of the exploration extract."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
# Spark widens a sum of decimal(18,2) to decimal(28,2); totals use that type.
MONEY_SUM = T.DecimalType(28, 2)

PAYMENTS_SCHEMA = T.StructType(
    [
        T.StructField("payment_id", T.LongType(), False),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("game_name", T.StringType(), True),
        T.StructField("payment_date", T.DateType(), True),
        T.StructField("revenue_amount_usd", MONEY, True),
        T.StructField("loaded_at", T.TimestampType(), False),
    ]
)

USERS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType(), False),
        T.StructField("game_name", T.StringType(), True),
        T.StructField("language", T.StringType(), True),
        T.StructField("has_older_device_model", T.BooleanType(), True),
        T.StructField("age", T.IntegerType(), True),
    ]
)

USER_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType(), False),
        T.StructField("game_name", T.StringType(), True),
        T.StructField("language", T.StringType(), True),
        T.StructField("has_older_device_model", T.BooleanType(), True),
        T.StructField("age", T.IntegerType(), True),
        T.StructField("updated_at", T.TimestampType(), False),
        T.StructField("deleted", T.BooleanType(), False),
    ]
)

USER_ATTRIBUTES = ["game_name", "language", "has_older_device_model", "age"]
PAYMENT_COLUMNS = [f.name for f in PAYMENTS_SCHEMA.fields]

EXTRACT_SCHEMA = T.StructType(
    list(PAYMENTS_SCHEMA.fields)
    + [
        T.StructField("game_name_1", T.StringType(), True),
        T.StructField("language", T.StringType(), True),
        T.StructField("has_older_device_model", T.BooleanType(), True),
        T.StructField("age", T.IntegerType(), True),
    ]
)
