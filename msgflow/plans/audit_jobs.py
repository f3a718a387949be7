"""Audit checks and the incremental audit log, read from a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.operators import audit
from msgflow.plans.common import DEFAULT_RUN_AT, lifecycle, table
from msgflow.schemas import AUDIT_LOG_SCHEMA
from msgflow.session import run_path
from msgflow.sources.buckets import BucketedTable, hashed
from msgflow.sources.versioned import VersionedTable


def audit_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.duplicate_issues(table(spark, data_dir, "messages"))


def audit_read_before_sent(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.lifecycle_issues(lifecycle(spark, data_dir), checks=("read_before_sent",))


def audit_delivered_before_sent(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.lifecycle_issues(lifecycle(spark, data_dir), checks=("delivered_before_sent",))


def audit_missing_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.lifecycle_issues(lifecycle(spark, data_dir), checks=("missing_routing",))


def audit_empty_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.lifecycle_issues(lifecycle(spark, data_dir), checks=("empty_routing",))


def _run_log(
    spark: SparkSession,
    data_dir: str,
    log_root: str | None,
    run_at: dt.datetime,
    use_watermark: bool,
) -> DataFrame:
    """Merge new issues into the log at ``log_root`` and switch readers to it.

    The first run starts from the data folder's audit_log. Later ones rewrite
    only the buckets of the log that get new rows, and nothing if there are none.
    """
    store = VersionedTable(spark, log_root or run_path(spark, "audit_log"))
    log = BucketedTable(store, "audit_log", AUDIT_LOG_SCHEMA, hashed("audit_id"))
    prior = log.read() if log.folders else table(spark, data_dir, "audit_log")
    added = audit.new_issues(
        table(spark, data_dir, "messages"), lifecycle(spark, data_dir), prior, run_at, use_watermark=use_watermark
    )
    if not log.folders:
        log.replace([], audit.keyed_upsert(prior, added, "audit_id"))
    else:
        log.upsert(added, "audit_id")
    store.write_parts({"audit_log": log.listed()})
    return log.read()


def refresh_audit_log(
    spark: SparkSession, data_dir: str, log_root: str | None = None, run_at: dt.datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """One daily audit run: checks since the last logged run, merged by audit id."""
    return _run_log(spark, data_dir, log_root, run_at, use_watermark=True)


def full_audit_backfill(
    spark: SparkSession, data_dir: str, log_root: str | None = None, run_at: dt.datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Re-audit all history without the watermark, logging every issue not yet logged."""
    return _run_log(spark, data_dir, log_root, run_at, use_watermark=False)


def audit_log(spark: SparkSession, data_dir: str, run_at: dt.datetime = DEFAULT_RUN_AT) -> DataFrame:
    """Every issue of the five checks over all data as audit-log rows (audit id
    and run time added), before any comparison with a prior log."""
    issues = audit.all_issues(table(spark, data_dir, "messages"), lifecycle(spark, data_dir))
    return audit.new_log_rows(issues, None, run_at)


def incremental_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw messages inserted after the last logged run (all of them for an empty log)."""
    mark = audit.audit_watermark(table(spark, data_dir, "audit_log"))
    messages = table(spark, data_dir, "messages")
    return messages if mark is None else messages.filter(F.col("inserted_at") > F.lit(mark))


def audit_log_incremental(spark: SparkSession, data_dir: str, run_at: dt.datetime = DEFAULT_RUN_AT) -> DataFrame:
    """The rows one daily run adds: issues since the last logged run that are
    not yet logged under the same (related_uuid, check_name)."""
    prior = table(spark, data_dir, "audit_log")
    mark = audit.audit_watermark(prior)
    issues = audit.all_issues(table(spark, data_dir, "messages"), lifecycle(spark, data_dir), watermark=mark)
    return audit.new_log_rows(issues, prior, run_at)
