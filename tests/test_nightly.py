"""The nightly refresh publishes a complete run or nothing."""

import os
import tempfile

import pytest

from paylens.plans import nightly
from paylens.plans import revenue
from paylens.sources.scratch import scratch_root
from tests.conftest import data_dir


def test_refresh_counts_and_rerun(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    root = tempfile.mkdtemp(prefix="paylens-nightly-")
    first = {r.table_name: r.rows for r in nightly.refresh_revenue_tables(spark, folder, root).collect()}
    assert list(first) == nightly.TABLES
    assert first["revenue_ledger"] == revenue.revenue_ledger(spark, folder).count()
    run = nightly.published_run(spark, root)
    second = {r.table_name: r.rows for r in nightly.refresh_revenue_tables(spark, folder, root).collect()}
    assert second == first and nightly.published_run(spark, root) != run


def test_default_refresh_replaces_the_last_one(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    root = os.path.join(scratch_root(spark), "tables", "nightly")
    runs = []
    for _ in range(2):
        nightly.nightly_revenue_refresh(spark, folder)
        runs.append(nightly.published_run(spark, root))
    assert None not in runs and runs[0] != runs[1]


def test_failed_run_leaves_published_tables(spark, tmp_path):
    folder = os.path.join(data_dir(), "sf0.001")
    root = tempfile.mkdtemp(prefix="paylens-nightly-")
    nightly.refresh_revenue_tables(spark, folder, root)
    run = nightly.published_run(spark, root)
    before = nightly.read_published(spark, root, "monthly_kpis").count()
    # A made-up users table with a repeated id breaks a promise.
    bad = str(tmp_path)
    for name in ("game_payments", "paid_user_updates"):
        os.symlink(os.path.join(folder, f"{name}.parquet"), os.path.join(bad, f"{name}.parquet"))
    users = spark.read.parquet(os.path.join(folder, "paid_users.parquet"))
    users.unionByName(users.limit(1)).write.parquet(os.path.join(bad, "paid_users.parquet"))
    with pytest.raises(nightly.InputValidationError):
        nightly.refresh_revenue_tables(spark, bad, root)
    assert nightly.published_run(spark, root) == run
    assert nightly.read_published(spark, root, "monthly_kpis").count() == before


def test_run_that_fails_between_writes_leaves_published_tables(spark, monkeypatch):
    folder = os.path.join(data_dir(), "sf0.001")
    root = tempfile.mkdtemp(prefix="paylens-nightly-")
    nightly.refresh_revenue_tables(spark, folder, root)
    run = nightly.published_run(spark, root)

    def fail(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(nightly.ledger, "build_ledger", fail)
    with pytest.raises(RuntimeError):
        nightly.refresh_revenue_tables(spark, folder, root)
    assert nightly.published_run(spark, root) == run
    assert nightly.read_published(spark, root, "revenue_ledger").count() > 0
