"""Completeness rules evaluated on raw message rows (no deduplication)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.functions.text import is_blank

# Rule codes in report order, with the flag column each one sets.
RULES = (
    ("MISSING_INBOUND_CONTENT", "missing_inbound_content"),
    ("MISSING_OUTBOUND_CONTENT", "missing_outbound_content"),
    ("MISSING_SENDER", "missing_sender"),
    ("MISSING_ADDRESSEE", "missing_addressee"),
    ("MISSING_EXTERNAL_TIMESTAMP", "missing_external_timestamp"),
    ("FUTURE_EXTERNAL_TIMESTAMP", "future_external_timestamp"),
    ("INVALID_STATUS_TIMESTAMP", "invalid_status_timestamp"),
    ("MISSING_STATUS_RECORDS", "missing_status_records"),
)
FLAG_COLUMNS = [flag for _, flag in RULES]


def _flags(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Raw rows with the eight flags; the status lookup is a left join against
    the distinct lower-cased status uuids, so it never multiplies rows."""
    known = (
        statuses.select(F.lower("message_uuid").alias("_status_uuid"))
        .filter(F.col("_status_uuid").isNotNull())
        .distinct()
    )
    m = messages.withColumn("_uuid_key", F.lower("uuid"))
    joined = m.join(known, F.col("_uuid_key") == F.col("_status_uuid"), "left")
    inbound = F.col("direction") == "inbound"
    outbound = F.col("direction") == "outbound"
    rules = {
        "missing_inbound_content": inbound & is_blank(F.col("content")),
        "missing_outbound_content": outbound & is_blank(F.col("rendered_content")),
        "missing_sender": is_blank(F.col("masked_from_addr")),
        "missing_addressee": is_blank(F.col("masked_addressees")),
        "missing_external_timestamp": F.col("external_timestamp").isNull(),
        "future_external_timestamp": F.col("external_timestamp")
        > F.col("inserted_at") + F.expr("INTERVAL 1 HOUR"),
        "invalid_status_timestamp": F.col("last_status_timestamp") < F.col("external_timestamp"),
        "missing_status_records": outbound & F.col("_status_uuid").isNull(),
    }
    return joined.withColumns({k: F.coalesce(v, F.lit(False)) for k, v in rules.items()})


def completeness_flags(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Every raw message row with its eight rule flags (never NULL)."""
    flagged = _flags(messages, statuses)
    return flagged.select(
        F.col("uuid").alias("message_uuid"), F.col("id").alias("message_id"), *FLAG_COLUMNS
    )


def completeness_report(messages: DataFrame, statuses: DataFrame, run_at: dt.datetime) -> DataFrame:
    """Raw rows breaking at least one rule: ordered issue codes, their count,
    description and severity (1 MINOR, 2 WARNING, 3+ CRITICAL), most issues first."""
    flagged = _flags(messages, statuses)
    issues = F.array_compact(F.array(*[F.when(F.col(flag), F.lit(code)) for code, flag in RULES]))
    report = flagged.select(
        F.col("uuid").alias("message_uuid"),
        F.col("id").alias("message_id"),
        "direction",
        "message_type",
        "inserted_at",
        "external_timestamp",
        "last_status",
        "last_status_timestamp",
        issues.alias("issues"),
    ).withColumn("issue_count", F.size("issues").cast("int"))
    report = report.filter(F.col("issue_count") > 0)
    severity = F.when(F.col("issue_count") >= 3, "CRITICAL").when(F.col("issue_count") == 2, "WARNING").otherwise("MINOR")
    return report.select(
        "*",
        severity.alias("severity"),
        F.array_join("issues", ", ").alias("issue_description"),
        F.lit(run_at).cast("timestamp").alias("validation_timestamp"),
    )


def report_order() -> list:
    """Most issues first, then the newest insertion time (NULL first)."""
    return [F.col("issue_count").desc(), F.col("inserted_at").desc_nulls_first()]
