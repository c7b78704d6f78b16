"""Data audit: shape, missing values, game consistency, cardinality,
date ranges and control totals, raw and after validation.

Each check is a distributed aggregation returning a small DataFrame; the
one-row audit combines its parts through scalar subqueries rather than a
join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions import game_key, months_between_months, not_equal_or_unknown
from paylens.operators.behaviour import user_totals
from paylens.schemas import MONEY_SUM


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column count of each named table, copies included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns")
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Type, non-NULL and NULL count of every column of every table.

    One aggregation per table counts all its columns at once; the counts
    are then unpivoted into rows.
    """
    parts = []
    for name, df in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(c) for c in df.columns]
        )
        long = counts.unpivot("_rows", df.columns, "column_name", "non_null")
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        dtype = reduce(
            lambda acc, c: acc.when(F.col("column_name") == c, F.lit(types[c])),
            df.columns[1:],
            F.when(F.col("column_name") == df.columns[0], F.lit(types[df.columns[0]])),
        )
        parts.append(
            long.select(
                F.lit(name).alias("table_name"),
                "column_name",
                dtype.alias("data_type"),
                F.col("non_null").cast("long").alias("non_null"),
                (F.col("_rows") - F.col("non_null")).cast("long").alias("nulls"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def games_per_user(payments: DataFrame) -> DataFrame:
    """Distinct exact game spellings each user pays in (raw rows)."""
    return (
        payments.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count_distinct("game_name").alias("n_games"))
    )


def multi_game_users(payments: DataFrame, min_games: int = 2) -> DataFrame:
    """Users paying in at least ``min_games`` exact spellings, with the
    count after merging case and surrounding spaces."""
    return (
        payments.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count_distinct("game_name").alias("n_games"),
            F.count_distinct(game_key("game_name")).alias("n_games_normalised"),
        )
        .filter(F.col("n_games") >= min_games)
    )


def mean_games_per_user(payments: DataFrame) -> DataFrame:
    """Number of users and mean distinct games per user."""
    return games_per_user(payments).agg(
        F.count(F.lit(1)).alias("users"), F.avg(F.col("n_games").cast("double")).alias("mean_games")
    )


def exploration_extract(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Every delivered payment row with the user's registered attributes.

    The users' game becomes ``game_name_1``.  NULL user ids match nothing.
    The join is left to adaptive execution, which broadcasts a small users
    table and splits a skewed user's partition on a sort-merge join.
    """
    attrs = users.select(
        "user_id",
        F.col("game_name").alias("game_name_1"),
        "language",
        "has_older_device_model",
        "age",
    )
    return payments.join(attrs, "user_id", "left").select(
        "payment_id",
        "user_id",
        "game_name",
        "payment_date",
        "revenue_amount_usd",
        "loaded_at",
        "game_name_1",
        "language",
        "has_older_device_model",
        "age",
    )


def game_mismatches(extract: DataFrame) -> DataFrame:
    """Extract rows whose delivered and registered games differ exactly;
    a NULL on either side counts as a difference."""
    return extract.filter(not_equal_or_unknown("game_name", "game_name_1"))


def payments_audit(extract: DataFrame) -> DataFrame:
    """One-row audit of the extract: size, NULL cells, game mismatches,
    games per user, date range, distinct users and total revenue."""
    null_cells = sum((F.when(F.col(c).isNull(), 1).otherwise(0) for c in extract.columns), F.lit(0))
    per_user = games_per_user(extract)
    main = extract.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(null_cells).cast("long").alias("null_cells"),
        F.count(F.when(not_equal_or_unknown("game_name", "game_name_1"), 1)).alias("game_mismatches"),
        F.min("payment_date").alias("min_date"),
        F.max("payment_date").alias("max_date"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.coalesce(F.sum("revenue_amount_usd"), F.lit(0)).cast(MONEY_SUM).alias("total_revenue"),
    )
    multi = per_user.select(F.count(F.when(F.col("n_games") >= 2, 1))).scalar()
    mean = per_user.select(F.avg(F.col("n_games").cast("double"))).scalar()
    return main.select(
        F.col("n_rows"),
        F.lit(len(extract.columns)).alias("n_columns"),
        F.coalesce("null_cells", F.lit(0)).cast("long").alias("null_cells"),
        "game_mismatches",
        multi.alias("multi_game_users"),
        mean.alias("mean_games_per_user"),
        "min_date",
        "max_date",
        "distinct_users",
        "total_revenue",
    )


def _date_range(df: DataFrame, scope: str) -> DataFrame:
    return df.agg(
        F.min("payment_date").alias("min_date"),
        F.max("payment_date").alias("max_date"),
        F.min("loaded_at").alias("min_loaded_at"),
        F.max("loaded_at").alias("max_loaded_at"),
    ).select(
        F.lit(scope).alias("scope"),
        "*",
        (months_between_months("max_date", "min_date") + 1).alias("months"),
    )


def payment_date_range(payments: DataFrame, current: DataFrame) -> DataFrame:
    """Earliest and latest payment dates and arrivals, raw and current."""
    return _date_range(payments, "raw").unionByName(_date_range(current, "current"))


def _totals(df: DataFrame, scope: str) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("payment_id").alias("distinct_payments"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.coalesce(F.sum("revenue_amount_usd"), F.lit(0)).cast(MONEY_SUM).alias("total_revenue"),
    ).select(F.lit(scope).alias("scope"), "*")


def control_totals(payments: DataFrame, current: DataFrame) -> DataFrame:
    """Rows, distinct payments and users and total revenue, raw and current."""
    return _totals(payments, "raw").unionByName(_totals(current, "current"))


def payers_without_profile(current: DataFrame, users: DataFrame) -> DataFrame:
    """Paying users with no row in the users table, with payment totals."""
    totals = user_totals(current)
    return totals.join(users.select("user_id"), "user_id", "left_anti").select(
        "user_id", "payments", "revenue", "first_date", "last_date"
    )


def users_without_payments(current: DataFrame, users: DataFrame) -> DataFrame:
    """Registered users with no current payment at all."""
    payers = current.select("user_id").distinct()
    return users.join(payers, "user_id", "left_anti").select(*users.columns)
