"""Consent coverage of outbound messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def contact_consent_coverage(lifecycle: DataFrame, contacts: DataFrame, windows: DataFrame) -> DataFrame:
    """Outbound messages whose addressee had no consent window covering the send time.

    A window covers time t when valid_from <= t and (valid_to is NULL or
    t < valid_to). The address may belong to several contacts or none.
    The coverage test is an anti join on the address with the time range as a
    join condition, so only each address's own windows are compared.
    """
    sent = lifecycle.filter(
        (F.col("direction") == "outbound")
        & F.col("masked_addressees").isNotNull()
        & F.col("message_created_at").isNotNull()
    ).select("original_id", "masked_addressees", "message_created_at")
    addr_windows = contacts.select("contact_id", F.col("masked_addr").alias("_addr")).join(
        windows.filter(F.col("valid_from").isNotNull()).select("contact_id", "valid_from", "valid_to"),
        on="contact_id",
    )
    covers = (
        (F.col("masked_addressees") == F.col("_addr"))
        & (F.col("valid_from") <= F.col("message_created_at"))
        & (F.col("valid_to").isNull() | (F.col("message_created_at") < F.col("valid_to")))
    )
    uncovered = sent.join(addr_windows, covers, "left_anti")
    known = contacts.select(F.col("masked_addr").alias("_known")).distinct()
    flagged = uncovered.join(known, F.col("masked_addressees") == F.col("_known"), "left")
    return flagged.select(
        "original_id", "masked_addressees", "message_created_at", F.col("_known").isNotNull().alias("known_contact")
    )
