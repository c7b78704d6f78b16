"""Jobs that write their table replace it as a whole."""

import os

import pytest

from paylens.operators import feed
from paylens.plans import revenue
from paylens.sources import load_tables
from paylens.sources.published import published_run, read_published, replace_table
from tests.conftest import data_dir


def test_ingested_payments_and_quarantine(spark, tmp_path):
    folder, root = os.path.join(data_dir(), "sf0.001"), str(tmp_path)
    first = revenue.ingest_payments(spark, folder, root)
    payments = load_tables(spark, folder).payments
    assert sorted(first.collect(), key=str) == sorted(feed.current_payments(payments).collect(), key=str)
    rejected = read_published(spark, root, "payments").where("rejected = 'true'")
    assert rejected.count() == feed.payment_quarantine(payments).count() > 0
    run = published_run(spark, root)
    assert revenue.ingest_payments(spark, folder, root).exceptAll(first).count() == 0
    assert published_run(spark, root) != run


def test_a_failed_write_leaves_the_table(spark, tmp_path):
    root = str(tmp_path)
    replace_table(spark.range(3), root, "numbers")
    with pytest.raises(Exception, match="made to fail"):
        replace_table(spark.range(5).selectExpr("if(id = 4, raise_error('made to fail'), id) id"), root, "numbers")
    assert read_published(spark, root, "numbers").count() == 3
