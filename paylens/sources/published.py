"""Tables that are replaced as a whole.

Every write goes into a folder of its own.  Readers see it once a small mark names
it, so they always find one complete result, also while or after a write fails.
"""

from __future__ import annotations

import datetime
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.sources.headed_csv import read_headed_csv, write_headed_csv

POINTER = "_PUBLISHED"


def _markers(spark: SparkSession, root: str):
    """The file system of ``root`` and the names of its publication marks, oldest
    first."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(os.path.join(root, f"{POINTER}-*"))
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, sorted(status.getPath().getName() for status in fs.globStatus(pattern) or [])


def publish(spark: SparkSession, root: str, run_id: str) -> None:
    """Point readers at ``run_id`` by adding an empty file that names it.

    Readers take the newest mark.  No mark is ever replaced, so that there is a
    published run at any moment, also where files can't be overwritten.
    """
    fs, names = _markers(spark, root)
    number = int(names[-1].split("-")[1]) + 1 if names else 0
    mark = os.path.join(root, f"{POINTER}-{number:09d}-{run_id}")
    if not fs.createNewFile(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(mark)):
        raise OSError(f"could not publish run {run_id} under {root}")


def published_runs(spark: SparkSession, root: str) -> list[str]:
    """The run ids published under ``root``, oldest first."""
    return [name.split("-", 2)[2] for name in _markers(spark, root)[1]]


def published_run(spark: SparkSession, root: str) -> str | None:
    """The run id currently published under ``root``, if any."""
    return next(reversed(published_runs(spark, root)), None)


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table of the currently published run."""
    run = published_run(spark, root)
    if run is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return spark.read.parquet(os.path.join(root, f"run={run}", table))


def replace_csv_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write ``tables`` as headed CSV files, which replace those of the last export
    under ``root`` together, and return them read back from the files."""
    run_id = uuid.uuid4().hex
    paths = {name: os.path.join(root, f"run={run_id}", name) for name in tables}
    for name, df in tables.items():
        write_headed_csv(df, paths[name])
    publish(spark, root, run_id)
    return {name: read_headed_csv(spark, paths[name], df.schema) for name, df in tables.items()}


def replace_table(df: DataFrame, root: str, name: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as the new content of the table ``name`` under ``root`` and
    return it read back.  The same rows written again give the same table."""
    spark, run_id = df.sparkSession, uuid.uuid4().hex
    path = os.path.join(root, f"run={run_id}", name)
    df.write.partitionBy(*partition_by).parquet(path)
    publish(spark, root, run_id)
    return spark.read.schema(df.schema).parquet(path)


def extend_by_months(df: DataFrame, root: str, name: str, month: str, open_month: datetime.date | None) -> DataFrame:
    """Write those rows of ``df`` whose ``month`` was still open at the last run to the
    table ``name`` under ``root``, and return the whole table.

    Rows of months before ``open_month`` are final: no later run writes or replaces them.
    Those of ``open_month`` and after stand until the next run.  A run's id starts with
    its open month, so readers know from the ids alone which rows of each run count.
    With no ``open_month``, as for an empty feed, every month stays open.
    """
    spark = df.sparkSession
    opened = lambda run: run[:10]
    runs = published_runs(spark, root)
    last = opened(runs[-1]) if runs else "0001-01-01"
    run_id = f"{max(last, str(open_month or last))}-{uuid.uuid4().hex}"
    path = lambda run: os.path.join(root, f"run={run}", name)
    df.filter(F.col(month) >= F.lit(last).cast("date")).write.parquet(path(run_id))
    publish(spark, root, run_id)
    table = spark.read.schema(df.schema).parquet(path(run_id))
    # Only runs that closed a month hold final rows, so at most one a month is read.
    for before, run in zip(["0001-01-01", *map(opened, runs)], runs):
        if opened(run) > before:
            final = F.col(month) < F.lit(opened(run)).cast("date")
            table = table.unionByName(spark.read.schema(df.schema).parquet(path(run)).filter(final))
    return table
