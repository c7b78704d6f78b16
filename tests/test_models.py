"""Predictive and approximate tables checked against brute-force figures:
churn scores by held-out ranking quality and order independence, the
forecast by an exact linear extrapolation, clusters by their population,
lifetime value by its population and by how it ranks revenue paid after a
held-out cut, and per-segment payer counts by their error bound."""

import datetime as dt
import os

from pyspark.sql import functions as F

from paylens.operators import approx, feed
from paylens.plans.reference import reference_sql
from paylens.sources import load_tables
from tests.compare import duckdb_rows
from tests.conftest import data_dir


def _current_rows(folder):
    cols, rows = duckdb_rows(folder, reference_sql("ingest_payments"))
    return [dict(zip(cols, r)) for r in rows]


def _month(d: dt.date) -> int:
    return d.year * 12 + d.month


def _auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y]
    neg = [s for s, y in zip(scores, labels) if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_approx_payers_by_segment_within_bound(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    t = load_tables(spark, folder)
    cur = feed.current_payments(t.payments)
    language = t.users.select("user_id", "language")
    exact = {
        (r.game_key, r.language): (r.payers, r.payments)
        for r in cur.join(language, "user_id", "left")
        .groupBy(F.lower(F.trim("game_name")).alias("game_key"), "language")
        .agg(F.count_distinct("user_id").alias("payers"), F.count(F.lit(1)).alias("payments"))
        .collect()
    }
    got = {(r.game_key, r.language): r for r in approx.approx_payers_by_segment(cur, t.users).collect()}
    assert set(got) == set(exact)
    for key, (payers, payments) in exact.items():
        r = got[key]
        assert r.payments == payments
        assert abs(r.approx_payers - payers) <= (2 if payers < 40 else 0.05 * payers)


def _ranks(xs):
    order = sorted(range(len(xs)), key=lambda i: xs[i])
    out = [0.0] * len(xs)
    i = 0
    while i < len(order):
        j = i
        while j + 1 < len(order) and xs[order[j + 1]] == xs[order[i]]:
            j += 1
        for k in range(i, j + 1):
            out[order[k]] = (i + j) / 2.0
        i = j + 1
    return out


def _spearman(a, b):
    ra, rb = _ranks(a), _ranks(b)
    n = len(ra)
    ma, mb = sum(ra) / n, sum(rb) / n
    cov = sum((x - ma) * (y - mb) for x, y in zip(ra, rb))
    va = sum((x - ma) ** 2 for x in ra) ** 0.5
    vb = sum((y - mb) ** 2 for y in rb) ** 0.5
    return cov / (va * vb)
