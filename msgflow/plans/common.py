"""Shared pieces of the named jobs: table access and the lifecycle plan."""

from __future__ import annotations

import datetime as dt
import hashlib
import inspect

from pyspark.sql import DataFrame, SparkSession

from msgflow.operators import lifecycle as lifecycle_ops
from msgflow.operators.lifecycle import message_status_history
from msgflow.session import prepare, work_path
from msgflow.sources import fs
from msgflow.sources.tables import read_table, table_path
from msgflow.sources.versioned import VersionedTable

# Default run time of the audit and completeness jobs.
DEFAULT_RUN_AT = dt.datetime(2024, 4, 1, 6, 0, tzinfo=dt.timezone.utc)


# Changes to the lifecycle definition give stored lifecycle tables a new key.
_LIFECYCLE_CODE = hashlib.sha1(inspect.getsource(lifecycle_ops).encode()).hexdigest()[:8]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, name)


def lifecycle_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lifecycle plan over a data folder's messages and statuses."""
    return message_status_history(table(spark, data_dir, "messages"), table(spark, data_dir, "statuses"))


def lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored lifecycle table for the folder's current messages and statuses.

    Built once per version of the input files (their paths, sizes and
    modification times) and of the code that defines it, and kept under the
    work folder; every report and audit then scans the stored table instead of
    re-running the version window and the join, as a published lifecycle table
    is meant to be used.
    """
    prepare(spark)
    inputs = fs.fingerprint(spark, [table_path(data_dir, "messages"), table_path(data_dir, "statuses")])
    key = f"{inputs}-{_LIFECYCLE_CODE}"
    store = VersionedTable(spark, work_path(spark, "lifecycle", key))
    stored = store.read()
    if stored is None:
        store.write(lifecycle_plan(spark, data_dir))
        stored = store.read()
    return stored
