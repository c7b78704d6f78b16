"""The paid users dimension: merging the change feed, version history and
standardisation of attribute values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions import game_key, month_start, strip_ws, utc_date
from paylens.schemas import MONEY_SUM, USER_ATTRIBUTES

USER_COLUMNS = ["user_id", *USER_ATTRIBUTES]


def _change_order():
    """Order of competing changes: a delete wins a tie on ``updated_at``,
    then the smallest attribute values with NULLs first."""
    return [F.col("deleted").desc()] + [F.col(c).asc_nulls_first() for c in USER_ATTRIBUTES]


def latest_changes(updates: DataFrame) -> DataFrame:
    """Per user the winning change: latest ``updated_at``, ties resolved.

    Copies are equal in every column, so they resolve to one row.  The
    ``row_number() = 1`` filter keeps only one candidate per user on each
    map task before the shuffle, so a user with very many changes is
    reduced early.
    """
    w = Window.partitionBy("user_id").orderBy(F.col("updated_at").desc(), *_change_order())
    return updates.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1).drop("_n")


def upsert_paid_users(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge the change feed into the snapshot: the current users table.

    Users without changes keep their snapshot row; a user whose winning
    change is a delete disappears; any other winning change replaces or
    inserts the user's row.  Re-running with the same feed, in any row
    order, gives the same table.
    """
    latest = latest_changes(updates)
    untouched = users.join(latest.select("user_id"), "user_id", "left_anti").select(*USER_COLUMNS)
    changed = latest.filter(~F.col("deleted")).select(*USER_COLUMNS)
    return untouched.unionByName(changed)


def paid_users_history(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of each user's attributes with its validity interval.

    The snapshot row is the first version (``valid_from`` NULL), then one
    version per distinct ``updated_at`` (ties resolved as in the merge).
    """
    w_tie = Window.partitionBy("user_id", "updated_at").orderBy(*_change_order())
    changes = (
        updates.withColumn("_n", F.row_number().over(w_tie))
        .filter(F.col("_n") == 1)
        .select(*USER_COLUMNS, "deleted", F.col("updated_at").alias("valid_from"))
    )
    snapshot = users.select(
        *USER_COLUMNS, F.lit(False).alias("deleted"), F.lit(None).cast("timestamp").alias("valid_from")
    )
    versions = snapshot.unionByName(changes)
    w = Window.partitionBy("user_id").orderBy(F.col("valid_from").asc_nulls_first())
    return versions.withColumn("valid_to", F.lead("valid_from").over(w)).withColumn(
        "is_current", F.col("valid_to").isNull() & ~F.col("deleted")
    )


def payment_profiles_as_of(current: DataFrame, users: DataFrame, updates: DataFrame) -> DataFrame:
    """Each current payment with the user's attributes as they stood at the end, UTC,
    of its payment date; NULL where the user had none or was deleted.

    A profile only matters by day.  So changes are first reduced to the last of each
    user and day, and payments to the days on which a user pays; both stand in one
    row of days per user, along which the latest profile is carried forward.  Payments
    then find their profile by user and day, which spreads a user with very many
    payments over as many tasks as there are days.
    """
    profile = F.struct(*[F.when(~F.col("deleted"), F.col(c)).alias(c) for c in USER_ATTRIBUTES])
    changes = updates.withColumn("day", utc_date("updated_at"))
    last = Window.partitionBy("user_id", "day").orderBy(F.col("updated_at").desc(), *_change_order())
    changes = changes.withColumn("_n", F.row_number().over(last)).filter(F.col("_n") == 1)
    no_day, no_profile = F.lit(None).cast("date"), F.lit(None)
    snapshot = users.withColumn("deleted", F.lit(False)).select("user_id", no_day.alias("day"), profile.alias("profile"))
    changes = changes.select("user_id", "day", profile.alias("profile"))
    paid = current.select("user_id", F.col("payment_date").alias("day")).distinct()
    days = (
        snapshot.union(changes)
        .withColumn("is_paid", F.lit(False))
        .union(paid.select("user_id", "day", no_profile.cast(snapshot.schema["profile"].dataType), F.lit(True)))
    )
    # On the same day, changes come before payments.
    so_far = Window.partitionBy("user_id").orderBy(F.col("day").asc_nulls_first(), "is_paid")
    carried = F.last("profile", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0))
    known = days.withColumn("profile", carried).filter("is_paid")
    known = known.select("user_id", F.col("day").alias("payment_date"), "profile")
    return current.join(known, ["user_id", "payment_date"]).select(
        "payment_id",
        "user_id",
        "payment_date",
        "revenue_amount_usd",
        F.col("profile.game_name").alias("registered_game"),
        *[f"profile.{c}" for c in USER_ATTRIBUTES[1:]],
    )


def clean_paid_users(users: DataFrame, min_age: int = 1, max_age: int = 119) -> DataFrame:
    """Standardise language codes, game names and impossible ages.

    Cleaning is idempotent: language is trimmed and lower-cased, game names
    trimmed, empty strings become NULL, ages outside the range become NULL
    and are flagged.
    """
    language = F.lower(strip_ws("language"))
    game = strip_ws("game_name")
    valid_age = F.col("age").between(min_age, max_age)
    return users.select(
        "user_id",
        F.when(game != "", game).alias("game_name"),
        F.when(language != "", language).alias("language"),
        "has_older_device_model",
        F.when(valid_age, F.col("age")).alias("age"),
        (F.col("age").isNotNull() & ~valid_age).alias("age_was_invalid"),
    )


def user_summary(current: DataFrame, current_users: DataFrame) -> DataFrame:
    """One row per payer: lifetime figures and current attributes."""
    per_user = current.groupBy("user_id").agg(
        F.min("payment_date").alias("first_date"),
        F.max("payment_date").alias("last_date"),
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct(month_start("payment_date")).alias("paid_months"),
        F.coalesce(F.sum("revenue_amount_usd"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
        F.count_distinct(game_key("game_name")).alias("games"),
    )
    attrs = current_users.select("user_id", "language", "has_older_device_model", "age")
    return per_user.join(attrs, "user_id", "left")
