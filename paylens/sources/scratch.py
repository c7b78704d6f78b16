"""Where jobs put intermediate files.

Intermediate tables go under the session's ``spark.checkpoint.dir``, a
folder that every executor can reach.  A session that leaves it unset gets
a folder inside its warehouse, which Spark shares between the driver and
the executors as well; no job ever writes to a machine-local temp folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for this session's intermediate files."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_intermediate")
        spark.conf.set("spark.checkpoint.dir", path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A path under the scratch root that no earlier run has used."""
    return os.path.join(scratch_root(spark), f"{label}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and return it read back.

    Used for small intermediate tables (one row per user and month, or per
    user) that several parts of a plan read, such as the data set's horizon
    and the per-user windows: the feed is then deduplicated and aggregated
    once, and a lost executor recomputes nothing upstream of the table.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the scratch root and read it back.

    Unlike a checkpoint, the table keeps its columns apart, so later steps
    read only those they use.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
