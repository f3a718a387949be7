"""Erase what is held about contacts whose consent has ended, wherever it is."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADDRESS_COLUMNS = ("masked_from_addr", "masked_addressees", "masked_author")
TABLES = ("contacts", "consent_windows", "messages", "statuses", "message_links", "audit_log")


def due_addresses(contacts: DataFrame, windows: DataFrame, on: dt.datetime) -> DataFrame:
    """``address`` of people who gave consent, none of which is open or lasts beyond ``on``. One address is one person."""
    lasting = F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(on))
    return (
        contacts.join(windows, "contact_id")
        .groupBy(F.col("masked_addr").alias("address"))
        .agg(F.max(lasting).alias("lasting"))
        .where("address IS NOT NULL AND NOT lasting")
        .select("address")
    )


def message_ids_of(messages: DataFrame, addresses: DataFrame) -> DataFrame:
    """``id`` of every message of which any version names one of the addresses."""
    named = messages.select("id", F.explode(F.array_distinct(F.array(*ADDRESS_COLUMNS))).alias("address"))
    return named.join(addresses, "address", "left_semi").select("id").distinct()


def marked_for_erasure(tables: dict[str, DataFrame], on: dt.datetime) -> dict[str, DataFrame]:
    """The given tables, each with a column ``erased``.

    Messages go with all their versions, and with them their links, their status
    events and what the audit log says about them.
    """
    due = due_addresses(tables["contacts"], tables["consent_windows"], on)
    people = tables["contacts"].join(due.withColumnRenamed("address", "masked_addr"), "masked_addr", "left_semi")
    messages = tables["messages"]
    ids = message_ids_of(messages, due)
    uuids = messages.join(ids, "id", "left_semi").select(F.lower("uuid").alias("key")).distinct()
    found = {
        "contacts": [("contact_id", people.select(F.col("contact_id").alias("key")))],
        "consent_windows": [("contact_id", people.select(F.col("contact_id").alias("key")))],
        "messages": [("id", ids.withColumnRenamed("id", "key"))],
        "message_links": [("message_id", ids.withColumnRenamed("id", "key"))],
        "statuses": [("message_id", ids.withColumnRenamed("id", "key")), ("lower(message_uuid)", uuids)],
        "audit_log": [("lower(related_uuid)", uuids)],
    }
    return {name: _marked(tables[name], found[name]) for name in TABLES}


def _marked(rows: DataFrame, keys: list[tuple[str, DataFrame]]) -> DataFrame:
    """Add ``erased``: whether any of the key expressions meets its keys."""
    columns = rows.columns
    rows = rows.withColumn("erased", F.lit(False))
    for expression, found in keys:
        hit = found.distinct().select(F.col("key").alias("_key"), F.lit(True).alias("_hit"))
        rows = rows.withColumn("_own", F.expr(expression)).join(hit, F.col("_own") == F.col("_key"), "left")
        rows = rows.withColumn("erased", F.col("erased") | F.col("_hit").isNotNull()).select(*columns, "erased")
    return rows


def remaining_traces(kept: dict[str, DataFrame], erased: dict[str, DataFrame]) -> int:
    """How many kept rows still name an erased address, or an erased message by id or uuid."""
    addresses = erased["contacts"].select(F.col("masked_addr").alias("address")).distinct()
    ids = erased["messages"].select(F.col("id").alias("key")).distinct()
    uuids = erased["messages"].select(F.lower("uuid").alias("key")).distinct()
    left = [
        message_ids_of(kept["messages"], addresses),
        kept["contacts"].join(addresses, F.col("masked_addr") == F.col("address"), "left_semi"),
        kept["messages"].join(ids, F.col("id") == F.col("key"), "left_semi"),
        *[kept[t].join(ids, F.col("message_id") == F.col("key"), "left_semi") for t in ("statuses", "message_links")],
        kept["statuses"].join(uuids, F.lower("message_uuid") == F.col("key"), "left_semi"),
        kept["audit_log"].join(uuids, F.lower("related_uuid") == F.col("key"), "left_semi"),
    ]
    return sum(rows.count() for rows in left)
