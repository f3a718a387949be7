"""Data assertions applied to the messaging tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.operators import checks
from msgflow.plans.common import lifecycle, table
from msgflow.functions.time import utc_date

# Latitude bounds of the served region, in degrees.
REGION_LAT_BOUNDS = (6.0, 38.0)
# Status values that must not appear in delivered exports.
FORBIDDEN_STATUSES = ["enqueued", "pending", "deleted"]
RECENCY_AS_OF = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
DIRECTIONS = ["inbound", "outbound"]


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    lo, hi = REGION_LAT_BOUNDS
    return checks.check_accepted_range(table(spark, data_dir, "contacts"), "lat", lo, hi).select("contact_id", "lat")


def check_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    bad = checks.check_expression(table(spark, data_dir, "consent_windows"), "valid_to >= valid_from")
    return bad.select("window_id", "valid_from", "valid_to")


def check_not_empty_string(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_not_empty_string(table(spark, data_dir, "messages"), "content").select("id", "content")


def check_not_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_not_accepted_values(table(spark, data_dir, "statuses"), "status", FORBIDDEN_STATUSES)


def check_at_least_one(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_at_least_one(table(spark, data_dir, "messages"), "rendered_content", ["masked_from_addr"])


def check_not_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_not_constant(table(spark, data_dir, "statuses"), "status", ["number_id"])


def check_not_null_proportion(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_not_null_proportion(table(spark, data_dir, "contacts"), "facility_id", 0.97, 1.0, ["district"])


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_unique_combination(table(spark, data_dir, "statuses"), ["message_id", "status", "timestamp"])


def check_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_recency(
        table(spark, data_dir, "statuses"), "timestamp", "day", 1, RECENCY_AS_OF, group_by=["number_id"]
    )


def check_sequential_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_sequential_values(table(spark, data_dir, "messages"), "id", interval=1)


def check_exclusive_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    bad = checks.check_exclusive_ranges(
        table(spark, data_dir, "consent_windows"),
        "valid_from",
        "valid_to",
        partition_by=["contact_id"],
        gaps="allowed",
        zero_length_range_allowed=False,
        tie_breaker=["window_id"],
    )
    return bad.select("window_id", "contact_id", "valid_from", "valid_to")


def _status_children(statuses: DataFrame) -> DataFrame:
    return statuses.filter(F.col("status").isNotNull())


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    orphans = checks.check_relationships(
        _status_children(table(spark, data_dir, "statuses")), "message_id", table(spark, data_dir, "messages"), "id"
    )
    return orphans.select(F.col("message_id").alias("id"))


def check_equal_rowcount(spark: SparkSession, data_dir: str) -> DataFrame:
    outbound = lifecycle(spark, data_dir).filter(F.col("direction") == "outbound")
    outbound = outbound.select(utc_date(F.col("message_created_at")).alias("day")).filter(F.col("day").isNotNull())
    sent = table(spark, data_dir, "statuses").filter(F.col("status") == "sent")
    sent = sent.select(utc_date(F.col("timestamp")).alias("day")).filter(F.col("day").isNotNull())
    out = checks.check_equal_rowcount(outbound, sent, ["day"], ["day"], group_names=["day"])
    return out.select("day", "count_a", "count_b", "diff_count", "failures")


def check_fewer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    out = checks.check_fewer_rows(table(spark, data_dir, "message_links"), table(spark, data_dir, "messages"))
    return out.select(
        F.col("count_a").alias("count_links"),
        F.col("count_b").alias("count_messages"),
        "row_count_delta",
        "failures",
    )


def check_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    registry = table(spark, data_dir, "contacts").select("masked_addr")
    reached = (
        table(spark, data_dir, "messages")
        .filter(F.col("direction") == "outbound")
        .select(F.col("masked_addressees").alias("masked_addr"))
    )
    return checks.check_equality(registry, reached, ["masked_addr"])


def check_cardinality_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    sent = table(spark, data_dir, "statuses").filter(F.col("status") == "sent")
    return checks.check_cardinality_equality(
        table(spark, data_dir, "message_links"), "message_id", sent, "message_id"
    ).select("message_id", "num_rows", "side")


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = table(spark, data_dir, "messages")
    statuses = table(spark, data_dir, "statuses")
    uuid_owners = (
        messages.groupBy(F.lower("uuid").alias("uuid_key"))
        .agg(F.count_distinct("id").alias("ids"))
        .filter(F.col("ids") > 1)
    )
    orphans = checks.check_relationships(_status_children(statuses), "message_id", messages, "id")
    suite = [
        checks.failures_where(
            messages,
            {
                "messages_id_not_null": F.col("id").isNull(),
                "messages_direction_accepted": F.col("direction").isNotNull() & ~F.col("direction").isin(DIRECTIONS),
            },
        ),
        checks.failures(uuid_owners, "messages_uuid_unique"),
        checks.failures_where(statuses, {"statuses_status_not_null": F.col("status").isNull()}),
        checks.failures(orphans, "statuses_message_exists"),
    ]
    return checks.check_suite(suite, warn_above=0, error_above=100)
