"""Laws of the change feed of factors, of profiles by date, and of the refund ledger."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from paylens.operators import factors, feed
from paylens.operators.users import payment_profiles_as_of
from paylens.plans import reports, revenue
from paylens.schemas import PAYMENTS_SCHEMA, USER_UPDATES_SCHEMA, USERS_SCHEMA
from paylens.sources import load_tables

UTC = dt.timezone.utc
FIGURES = ["revenue", "revenue_changes", "revenue_change_factors"]


def figures(rows):
    return {(r.user_id, r.payment_month): tuple(r[c] for c in FIGURES) for r in rows.select("user_id", "payment_month", *FIGURES).collect()}


def test_changes_turn_the_old_factors_into_the_new(spark, small_dir):
    payments = load_tables(spark, small_dir).payments
    after = figures(factors.factor_rows(feed.current_payments(payments)))
    for since in ("2022-07-01 00:00:00+00", "2023-12-01 00:00:00+00"):
        table = figures(factors.factor_rows(feed.current_payments(payments.where(F.col("loaded_at") < since))))
        changes = revenue.factor_change_feed(spark, small_dir, since).collect()
        for r in changes:
            key = r.user_id, r.payment_month
            assert table.pop(key, (None,) * 3) == (r.revenue_before, r.revenue_changes_before, r.factor_before)
            if r.change != "removed":
                table[key] = r.revenue_after, r.revenue_changes_after, r.factor_after
        assert changes and table == after
    assert revenue.factor_change_feed(spark, small_dir, "2100-01-01 00:00:00+00").isEmpty()
    everything = revenue.factor_change_feed(spark, small_dir, "2000-01-01 00:00:00+00").collect()
    assert {r.change for r in everything} == {"added"} and len(everything) == len(after)


def payment(number, user, day, amount, loaded, game="g"):
    return number, user, game, day, None if amount is None else Decimal(amount), loaded


def test_profiles_stand_as_of_the_payment_date(spark):
    """Made-up users whose profiles change around midnight."""
    day = lambda n: dt.date(2022, 3, n)
    at = lambda n, hour=0, micros=0: dt.datetime(2022, 3, n, hour, 0, 0, micros, UTC)
    users = spark.createDataFrame([("a", "old", "en", True, 30)], USERS_SCHEMA)
    change = lambda user, when, lang, deleted=False: (user, None if deleted else "new", lang, None, None, when, deleted)
    updates = [
        change("a", at(5), "de"), change("a", at(5, 12), "fr"), change("a", at(7), None, deleted=True), change("a", at(8, 23), "uk"),
        change("b", at(3), "pl"), change("a", at(5, 12), "fr"),
    ]
    expected = {
        ("a", 4): ("old", "en"), ("a", 5): ("new", "fr"), ("a", 6): ("new", "fr"), ("a", 7): (None, None), ("a", 8): ("new", "uk"),
        ("b", 2): (None, None), ("b", 3): ("new", "pl"), ("c", 3): (None, None),
    }
    rows = [payment(i, user, day(n), "1", at(20)) for i, (user, n) in enumerate(expected)]
    current = spark.createDataFrame(rows, PAYMENTS_SCHEMA)
    for feed_rows in (updates, updates[::-1]):
        found = payment_profiles_as_of(current, users, spark.createDataFrame(feed_rows, USER_UPDATES_SCHEMA)).collect()
        assert {(r.user_id, r.payment_date.day): (r.registered_game, r.language) for r in found} == expected


def test_payments_of_one_account_are_spread_over_tasks(spark, small_dir):
    t = load_tables(spark, small_dir)
    current = feed.current_payments(t.payments)
    largest = current.groupBy("user_id").count().orderBy(F.desc("count")).first()
    before = spark.conf.get("spark.sql.adaptive.enabled"), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = payment_profiles_as_of(current, t.users, t.user_updates).where(F.col("user_id") == largest.user_id)
        tasks = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before[0])
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before[1])
    assert sum(tasks) == largest["count"] and len(tasks) > 1 and max(tasks) < 0.6 * sum(tasks)


def test_refund_ledger_adds_up(spark, small_dir):
    totals, groups = Counter(), defaultdict(Decimal)
    for r in revenue.refund_adjusted_ledger(spark, small_dir).collect():
        if r.revenue_type == "revenue":
            totals[r.payment_month] += r.revenue_amount
        if r.revenue_type in ("revenue", "correction"):
            groups[r.user_id, r.payment_month, r.game_name] += r.revenue_amount if r.revenue_type == "revenue" else -r.revenue_amount
    assert totals == {r.payment_month: r.revenue for r in reports.monthly_kpis(spark, small_dir).collect()}
    assert all(charged >= 0 for charged in groups.values())
