"""Completeness rules, the chat feed and status-to-message consistency."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from msgflow.operators import completeness, feed, integrity
from msgflow.plans.common import DEFAULT_RUN_AT, table
from msgflow.session import run_path
from msgflow.sources.versioned import VersionedTable


def completeness_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return completeness.completeness_flags(table(spark, data_dir, "messages"), table(spark, data_dir, "statuses"))


def completeness_report(
    spark: SparkSession, data_dir: str, out_root: str | None = None, run_at: dt.datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Write the report sorted by issue count then insertion time (both
    descending, NULL time first) as a new version, and return it in that order."""
    report = completeness.completeness_report(
        table(spark, data_dir, "messages"), table(spark, data_dir, "statuses"), run_at
    )
    target = VersionedTable(spark, out_root or run_path(spark, "completeness_report"))
    target.write(report.orderBy(*completeness.report_order()))
    return target.read().orderBy(*completeness.report_order())


def message_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.message_feed(table(spark, data_dir, "messages"))


def message_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.message_text_features(table(spark, data_dir, "messages"))


def message_key_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.message_key_mismatch(table(spark, data_dir, "messages"), table(spark, data_dir, "statuses"))
