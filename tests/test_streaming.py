"""Streaming jobs over small made-up feeds: the maintained tables equal the
batch tables for any batch split and across restarts."""

import base64
import glob
import hashlib
import os
import tempfile
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from paylens.operators import factors, feed
from paylens.streaming import factor_refresh
from tests.fixtures import payments_df

# Made-up feed: a correction in a later slice, a copy, an invalid row, a
# late row for an old month and a payment moving between users.
SLICES = [
    [
        ("a", "g1", "2022-01-05", 10, 1, "2022-01-06 10:00:00"),
        ("a", "g1", "2022-02-05", 12, 2, "2022-02-06 10:00:00"),
        ("b", "G1 ", "2022-02-07", 5, 3, "2022-02-08 10:00:00"),
        (None, "g1", "2022-02-07", 5, 4, "2022-02-08 10:00:00"),
    ],
    [
        ("a", "g1", "2022-02-05", 0, 2, "2022-03-01 00:00:00"),
        ("b", "G1 ", "2022-02-07", 5, 3, "2022-02-08 10:00:00"),
        ("c", "g2", "2022-03-01", 7, 5, "2022-03-02 00:00:00"),
        ("b", "g1", "2022-01-20", 3, 6, "2022-03-03 00:00:00"),
    ],
    [
        ("c", "g2", "2022-04-02", 9, 7, "2022-04-03 00:00:00"),
        ("d", "g2", "2022-03-01", 7, 5, "2022-04-04 00:00:00"),
        ("a", "g1", "2030-01-01", 1, 8, "2022-04-04 00:00:00"),
        ("e", None, "2022-04-20", None, 9, "2022-04-21 00:00:00"),
    ],
]


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def write_slices(spark, folder, slices):
    for part in slices:
        payments_df(spark, part).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="paylens-stream-test-")


def all_rows():
    return [r for s in SLICES for r in s]


def stored_payments(spark, root):
    """Payment rows in all tables under ``root`` but its output."""
    folders = [os.path.join(root, d) for d in os.listdir(root) if d not in ("output", "factors")]
    tables = [spark.read.parquet(d) for d in folders]
    return sum(t.where("payment_id is not null").count() for t in tables if "payment_id" in t.columns)


def test_empty_batches_leave_the_tables_as_they_are(spark, workdir):
    batches = [[], SLICES[0], [], SLICES[0]]
    for part in batches:
        factor_refresh.refresh_slice(payments_df(spark, part), workdir, 4)
    want = factors.factor_rows(feed.current_payments(payments_df(spark, SLICES[0])))
    assert rows(factor_refresh.read_factors(spark, workdir)) == rows(want.select(*factor_refresh.REFRESH_COLUMNS))
    assert len([d for d in os.listdir(os.path.join(workdir, "versions")) if d.startswith("arrival=")]) == 1


class Stopped(Exception):
    pass


# Made-up feed in which first payments are corrected: to a later date, to another user, to an
# invalid version and back, with copies and a tie.
FIRST_PAYMENTS = [
    [
        ("a", "g1", "2022-01-05", 10, 1, "2022-02-01 00:00:00"),
        ("a", "g2", "2022-01-09", 11, 2, "2022-02-01 00:00:00"),
        ("b", "g1", "2022-01-03", 12, 3, "2022-02-01 00:00:00"),
        ("b", "g1", "2022-01-08", None, 4, "2022-02-01 00:00:00"),
        ("c", None, "2022-01-04", 13, 5, "2022-02-01 00:00:00"),
    ],
    [
        ("a", "g1", "2022-01-20", 10, 1, "2022-03-01 00:00:00"),
        ("d", "g1", "2022-01-03", 12, 3, "2022-03-01 00:00:00"),
        (None, "g1", "2022-01-04", 13, 5, "2022-03-01 00:00:00"),
        ("a", "g2", "2022-01-09", 11, 2, "2022-02-01 00:00:00"),
        ("d", "g3", "2022-01-03", 14, 0, "2022-03-01 00:00:00"),
    ],
    [
        ("c", "g1", "2022-01-06", 13, 5, "2022-04-01 00:00:00"),
        ("b", "g1", "2022-01-01", 15, 6, "2022-04-01 00:00:00"),
        ("d", "g3", "2022-03-03", 14, 0, "2022-04-01 00:00:00"),
    ],
]
