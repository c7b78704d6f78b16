"""Spark session helpers.

The library never invents storage locations: the checkpoint folder comes
from ``spark.checkpoint.dir`` (a shared, cluster-visible path) and callers
that run without one, such as tests, pass a folder of their own.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "paylens",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the settings the library expects.

    Time zone is pinned to UTC so that month boundaries and dates derived
    from timestamps do not depend on the machine.  Adaptive execution is
    on so that shuffle partition counts and skewed joins are re-planned
    at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the session's checkpoint folder, registering it with Spark.

    ``spark.checkpoint.dir`` is read from the session.  ``fallback`` is used
    only when that setting is absent (tests and single-machine runs); it is
    then stored in the session so later calls agree.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not fallback:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a shared folder "
                "visible to every executor"
            )
        path = fallback
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path
