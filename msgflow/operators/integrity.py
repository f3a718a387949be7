"""Consistency between status events and the messages they point to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.operators.lifecycle import latest_message_version


def message_key_mismatch(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Status events whose message uuid differs (ignoring case) from the uuid of
    the latest version of the message their numeric id points to."""
    events = statuses.filter(F.col("message_id").isNotNull() & F.col("message_uuid").isNotNull())
    latest = latest_message_version(messages).select(
        F.col("message_id").alias("_mid"), F.lower("message_uuid").alias("expected_uuid")
    )
    joined = events.join(latest, F.col("message_id") == F.col("_mid"), "inner")
    return joined.filter(F.lower("message_uuid") != F.col("expected_uuid")).select(
        F.col("id").alias("status_id"), "message_id", "message_uuid", "expected_uuid", "status"
    )
