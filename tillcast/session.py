"""Session construction and the shared storage folder.

Jobs that persist data (landed copies, materialized tables, model tables,
stream checkpoints) write below one shared folder.  On a cluster that folder is
the one named by ``spark.checkpoint.dir``, which every executor can reach.  When
the setting is absent and Spark runs in local mode, a fresh folder is created
for the session; on a cluster a missing setting is an error, because a
machine-local folder would be invisible to the executors.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def build_session(master: str = "local[*]", app_name: str = "tillcast",
                  shuffle_partitions: int = 8, driver_memory: str = "16g",
                  extra: dict | None = None) -> SparkSession:
    """Return a session configured the way the jobs expect (UTC, AQE on).

    ``driver_memory`` matters in local mode only, where the driver JVM also
    runs the tasks.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def storage_root(spark: SparkSession) -> str:
    """The shared folder for persisted outputs (see module docstring)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all "
            "executors before running jobs that persist data")
    app_id = spark.sparkContext.applicationId
    if app_id not in _LOCAL_ROOTS:
        path = tempfile.mkdtemp(prefix="tillcast-")
        spark.sparkContext.setCheckpointDir(path)
        _LOCAL_ROOTS[app_id] = path
    return _LOCAL_ROOTS[app_id]


def storage_path(spark: SparkSession, *parts: str) -> str:
    """A path below :func:`storage_root`."""
    return os.path.join(storage_root(spark), *parts)
