"""Approximate aggregates stay inside their error bounds; the user sample
is reproducible and keeps whole users."""

import os

from pyspark.sql import functions as F

from paylens.operators import approx, cohorts, feed
from paylens.operators.monthly import with_month
from paylens.sources import load_tables
from tests.conftest import data_dir


def current(spark, sf):
    return feed.current_payments(load_tables(spark, os.path.join(data_dir(), sf)).payments)


def test_approx_monthly_payers_within_five_percent(spark):
    cur = current(spark, "sf0.01")
    exact = {r[0]: r[1] for r in with_month(cur).groupBy("payment_month").agg(F.count_distinct("user_id")).collect()}
    got = {r.payment_month: r.approx_paid_users for r in approx.approx_monthly_payers(cur).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_approx_quantiles_rank_error(spark):
    cur = current(spark, "sf0.01")
    values = {}
    for r in cohorts.user_month_revenue(cur).collect():
        values.setdefault(r.payment_month, []).append(float(r.revenue))
    for r in approx.approx_revenue_quantiles(cur).collect():
        vals = sorted(values[r.payment_month])
        n = len(vals)
        assert r.n == n and r.p50 <= r.p90 <= r.p99
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= tol


def test_sample_is_reproducible_whole_and_sized(spark):
    cur = current(spark, "sf0.1")
    a = approx.sampled_user_audit(cur, 0.1, seed=7)
    b = approx.sampled_user_audit(cur.repartition(5), 0.1, seed=7)
    users_a = {r.user_id for r in a.select("user_id").distinct().collect()}
    assert users_a == {r.user_id for r in b.select("user_id").distinct().collect()}
    n = cur.select("user_id").distinct().count()
    assert abs(len(users_a) - 0.1 * n) <= 0.1 * 0.1 * n
    chosen = cur.join(a.select("user_id").distinct(), "user_id", "left_semi")
    assert chosen.count() == a.count()
    other = approx.sampled_user_audit(cur, 0.1, seed=8).select("user_id").distinct().collect()
    assert {r.user_id for r in other} != users_a
