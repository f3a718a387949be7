"""Schemas of the two exports, in export (positional) column order."""

from __future__ import annotations

from pyspark.sql import types as T

MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("message_type", T.StringType()),
        T.StructField("masked_addressees", T.StringType()),
        T.StructField("masked_author", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("author_type", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("external_id", T.StringType()),
        T.StructField("external_timestamp", T.TimestampType()),
        T.StructField("masked_from_addr", T.StringType()),
        T.StructField("is_deleted", T.BooleanType()),
        T.StructField("last_status", T.StringType()),
        T.StructField("last_status_timestamp", T.TimestampType()),
        T.StructField("rendered_content", T.StringType()),
        T.StructField("source_type", T.StringType()),
        T.StructField("uuid", T.StringType()),
        T.StructField("inserted_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

STATUSES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("uuid", T.StringType()),
        T.StructField("message_uuid", T.StringType()),
        T.StructField("message_id", T.LongType()),
        T.StructField("number_id", T.LongType()),
        T.StructField("inserted_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

AUDIT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("audit_id", T.StringType()),
        T.StructField("execution_at", T.TimestampType()),
        T.StructField("related_uuid", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("issue_details", T.StringType()),
    ]
)

ISSUE_COLUMNS = ["related_uuid", "check_name", "severity", "issue_details"]

LIFECYCLE_SCHEMA = T.StructType(
    [
        T.StructField("uuid", T.StringType()),
        T.StructField("original_id", T.LongType()),
        T.StructField("content", T.StringType()),
        T.StructField("rendered_content", T.StringType()),
        T.StructField("message_type", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("masked_addressees", T.StringType()),
        T.StructField("masked_sender", T.StringType()),
        T.StructField("message_created_at", T.TimestampType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("read_at", T.TimestampType()),
        T.StructField("failed_at", T.TimestampType()),
        T.StructField("seconds_to_read", T.LongType()),
        T.StructField("has_delete_log", T.IntegerType()),
    ]
)

LIFECYCLE_COLUMNS = LIFECYCLE_SCHEMA.names
