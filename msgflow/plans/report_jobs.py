"""Engagement reports read from a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.operators import audit, daily_users, outreach, replies, reports, trends
from msgflow.plans.common import lifecycle, table
from msgflow.session import run_path
from msgflow.sources.versioned import VersionedTable


def weekly_user_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekly_user_trends(lifecycle(spark, data_dir))


def weekly_users_by_day(
    spark: SparkSession, data_dir: str, users_root: str | None = None, since: dt.date | None = None
) -> DataFrame:
    """Weekly users from bitmaps kept per day at ``users_root``; only days from ``since`` on are counted again."""
    store = VersionedTable(spark, users_root or run_path(spark, "daily_users"))
    rows = lifecycle(spark, data_dir)
    daily_users.take_in_days(store, rows if since is None else rows.where(F.to_date("message_created_at") >= F.lit(since)))
    return daily_users.weekly_users(store)


def read_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.read_fraction(lifecycle(spark, data_dir))


def time_to_read_histogram(spark: SparkSession, data_dir: str, bin_seconds: float = 60) -> DataFrame:
    return reports.time_to_read_histogram(lifecycle(spark, data_dir), bin_seconds)


def recent_outbound_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recent_outbound_statuses(lifecycle(spark, data_dir))


def contact_engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.contact_engagement_summary(lifecycle(spark, data_dir))


def daily_status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_status_funnel(lifecycle(spark, data_dir))


def late_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_status_report(table(spark, data_dir, "statuses"))


def duplicate_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_hotspots(audit.duplicate_flags(table(spark, data_dir, "messages")))


def daily_active_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_active_senders(lifecycle(spark, data_dir))


def template_broadcast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.template_broadcast_report(lifecycle(spark, data_dir))


def reply_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every message a contact wrote, the service message it followed and the next one sent back."""
    return replies.reply_times(lifecycle(spark, data_dir))


def reach_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and in which languages the service reaches its enrolled contacts."""
    return outreach.reach_by_district(lifecycle(spark, data_dir), table(spark, data_dir, "contacts"))


def enrolment_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of enrolment, how many contacts still write in the months after it."""
    return outreach.enrolment_retention(lifecycle(spark, data_dir), table(spark, data_dir, "contacts"))


def delivery_outages(spark: SparkSession, data_dir: str, min_messages: int = 3) -> DataFrame:
    """The stretches in which nothing a service number sent arrived."""
    return trends.delivery_outages(lifecycle(spark, data_dir), min_messages)


def inbound_word_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words contacts write more or less often than in the week before."""
    return trends.inbound_word_trends(lifecycle(spark, data_dir))


def read_share_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the known read share of each week's messages grows with every day waited."""
    return trends.read_share_maturity(lifecycle(spark, data_dir), table(spark, data_dir, "statuses"))
