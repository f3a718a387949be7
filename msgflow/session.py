"""Session settings and the shared work folder.

All time arithmetic in this library is defined in UTC, so every job pins the
session time zone to UTC before it builds a plan. Written tables and streaming
checkpoints live under the folder the session names in ``spark.checkpoint.dir``;
only when the session names none (local runs, tests) is a private folder made
and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (dates, weeks and hours are UTC)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, creating a local one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if configured:
        sc.setCheckpointDir(configured)
    elif not sc.master.startswith("local"):
        raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all machines of the cluster share")
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="msgflow-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder, e.g. ``work_path(spark, "warehouse")``."""
    return "/".join([checkpoint_dir(spark), "msgflow", *parts])


def run_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, never-used path below the work folder for one run of a job."""
    return work_path(spark, *parts, f"run-{uuid.uuid4().hex[:12]}")


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on."""
    use_utc(spark)
    return spark
