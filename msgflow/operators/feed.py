"""The chat feed: every raw message numbered 1..n in time order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.functions.text import char_length, has_media
from msgflow.operators.lifecycle import tie_breakers
from msgflow.operators.ordering import number_by_ranges, sort_key
from msgflow.schemas import MESSAGES_SCHEMA


def feed_order() -> list:
    """Time order of the feed: external time (NULL last), id, insertion time
    (NULL last), update time, then the other columns."""
    return [
        F.col("external_timestamp").asc_nulls_last(),
        F.col("id").asc_nulls_last(),
        F.col("inserted_at").asc_nulls_last(),
        F.col("updated_at").asc_nulls_last(),
        *tie_breakers(MESSAGES_SCHEMA.names, ["external_timestamp", "id", "inserted_at", "updated_at"]),
    ]


def _numbered(messages: DataFrame) -> DataFrame:
    key = sort_key(F.unix_micros("external_timestamp"), F.col("id"))
    return number_by_ranges(messages, key, feed_order(), name="_feed_number")


def message_feed(messages: DataFrame) -> DataFrame:
    """Raw messages numbered in time order, with sender and displayed text."""
    return _numbered(messages).select(
        F.col("_feed_number").alias("message_id"),
        F.col("uuid").alias("message_uuid"),
        F.col("external_timestamp").alias("message_timestamp"),
        F.col("masked_author").alias("sender"),
        F.coalesce("rendered_content", "content").alias("message"),
        "direction",
        "message_type",
        "is_deleted",
    )


def message_text_features(messages: DataFrame) -> DataFrame:
    """The feed reduced to id, time, sender and text, plus length and media flag."""
    feed = _numbered(messages).select(
        F.col("_feed_number").alias("message_id"),
        F.col("external_timestamp").alias("message_timestamp"),
        F.col("masked_author").alias("sender"),
        F.coalesce("rendered_content", "content").alias("message"),
    )
    return feed.select(
        "*",
        char_length(F.col("message")).cast("int").alias("message_length"),
        has_media(F.col("message")).alias("has_media"),
    )
