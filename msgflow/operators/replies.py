"""What contacts reply to, and how long they wait for an answer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.functions.time import seconds_between
from msgflow.operators.ordering import with_nearest_marked


def reply_times(lifecycle: DataFrame) -> DataFrame:
    """For every message a contact wrote, the service message before and after it.

    All messages are put in one order by contact and time, with service messages
    first among equal times, so the prompt is the nearest service message before
    a contact's message and the answer the nearest one after it. The order is
    split over tasks by range, which also splits a very active contact.
    """
    inbound = F.col("direction") == "inbound"
    turns = (
        lifecycle.where(
            F.col("message_created_at").isNotNull()
            & (inbound | ((F.col("direction") == "outbound") & F.col("failed_at").isNull()))
        )
        .select(
            F.when(inbound, F.col("masked_sender")).otherwise(F.col("masked_addressees")).alias("contact"),
            F.col("message_created_at").alias("written_at"),
            inbound.alias("inbound"),
            "original_id",
        )
        .where("contact <> ''")
    )
    columns = ["contact", "written_at", "inbound", "original_id"]
    near = with_nearest_marked(turns, [F.col(c).asc() for c in columns], ~F.col("inbound"), columns)
    same = lambda side, field: F.when(F.col(side)["contact"] == F.col("contact"), F.col(side)[field])
    return near.where("inbound").select(
        "original_id",
        "contact",
        "written_at",
        same("before", "original_id").alias("prompt_id"),
        seconds_between(same("before", "written_at"), F.col("written_at")).alias("seconds_since_prompt"),
        same("after", "original_id").alias("answer_id"),
        seconds_between(F.col("written_at"), same("after", "written_at")).alias("seconds_to_answer"),
    )
