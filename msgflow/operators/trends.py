"""Delivery outages, words that contacts write, and how read shares settle over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from msgflow.functions.time import micros_between, week_start
from msgflow.operators.ordering import with_nearest_marked

# Letters, combining marks and decimal digits; all else separates words.
WORD = r"[\p{L}\p{M}\p{Nd}]+"
_DAY_MICROS = 86_400_000_000


def delivery_outages(lifecycle: DataFrame, min_messages: int = 3) -> DataFrame:
    """Runs of at least ``min_messages`` consecutive messages of a sender none of which arrived.

    A message arrived if it was delivered or read. All senders are ordered
    together and split by range, so a busy one spreads over the tasks; a run is
    named by the last message that arrived before it.
    """
    sent = lifecycle.where("direction = 'outbound' AND message_created_at IS NOT NULL AND masked_sender <> ''").select(
        "masked_sender",
        "message_created_at",
        "original_id",
        F.col("failed_at").isNotNull().alias("failed"),
        F.coalesce("delivered_at", "read_at").isNotNull().alias("arrived"),
    )
    order = ["masked_sender", "message_created_at", "original_id"]
    marked = with_nearest_marked(sent, [F.col(c).asc() for c in order], F.col("arrived"), order)
    own = lambda side, value: F.when(F.col(f"{side}.masked_sender") == F.col("masked_sender"), F.col(f"{side}.{value}"))
    place = F.struct("message_created_at", "original_id")
    return (
        marked.where("NOT arrived")
        .groupBy("masked_sender", own("before", "original_id").alias("after_id"))
        .agg(
            F.min(place).original_id.alias("first_id"),
            F.min("message_created_at").alias("started_at"),
            F.max("message_created_at").alias("last_message_at"),
            F.count("*").alias("messages"),
            F.count_if("failed").alias("failed"),
            F.max(own("after", "message_created_at")).alias("recovered_at"),
        )
        .where(F.col("messages") >= min_messages)
        .drop("after_id")
    )


def inbound_word_trends(lifecycle: DataFrame) -> DataFrame:
    """Per week and word, the share of inbound messages that contain it, next to the week before.

    The share is taken of the week's messages with any word. It was 0 in a week
    without the word and is unknown (NULL) for a week without words.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("content"), F.lit(WORD), F.lit(0)))
    written = (
        lifecycle.where("direction = 'inbound' AND message_created_at IS NOT NULL")
        .select(week_start(F.col("message_created_at")).alias("week"), words.alias("words"))
        .where(F.size("words") > 0)
    )
    totals = written.groupBy("week").agg(F.count("*").alias("total"))
    counts = written.select("week", F.explode("words").alias("word")).groupBy("week", "word").agg(F.count("*").alias("messages"))
    # One row per week, with the total of the week before.
    earlier = totals.select(F.date_add("week", 7).alias("week"), F.col("total").alias("previous_total"))
    shares = counts.join(totals.join(earlier, "week", "left"), "week").withColumn("share", F.col("messages") / F.col("total"))
    before = shares.select(F.date_add("week", 7).alias("week"), "word", F.col("share").alias("previous"))
    previous = F.when(F.col("previous_total").isNotNull(), F.coalesce("previous", F.lit(0.0)))
    return shares.join(before, ["week", "word"], "left").select("week", "word", "messages", "share", previous.alias("previous_share"))


def read_share_maturity(lifecycle: DataFrame, statuses: DataFrame) -> DataFrame:
    """How the known read share of each week's outbound messages grows with every day waited.

    A message is known as read once a read event of it has been loaded. Days are
    counted from each message, and for a week only as far as events of all its
    messages can have been loaded.
    """
    known = statuses.where("status = 'read'").groupBy(F.col("message_id").alias("original_id")).agg(F.min("inserted_at").alias("known_at"))
    sent = lifecycle.where("direction = 'outbound' AND failed_at IS NULL AND message_created_at IS NOT NULL")
    waited = F.ceil(micros_between(F.col("message_created_at"), F.col("known_at")) / _DAY_MICROS).cast("int")
    by_day = (
        sent.select("original_id", "message_created_at")
        .join(known, "original_id", "left")
        .groupBy(week_start(F.col("message_created_at")).alias("week"), F.greatest(F.lit(1), waited).alias("days_waited"), F.col("known_at").isNull().alias("unread"))
        .agg(F.count("*").alias("n"))
    )
    # From here on there is at most one row per week and day.
    totals = by_day.groupBy("week").agg(F.sum("n").alias("messages"))
    last = statuses.agg(F.to_date(F.max("inserted_at"))).first()[0]
    last_day = F.datediff(F.lit(last).cast("date"), "week") - 7
    days = totals.where(last_day >= 1).select("week", "messages", F.explode(F.sequence(F.lit(1), last_day)).alias("days_waited"))
    upto = Window.partitionBy("week").orderBy("days_waited")
    return (
        days.join(by_day.where("NOT unread").select("week", "days_waited", "n"), ["week", "days_waited"], "left")
        .withColumn("known_read", F.sum(F.coalesce("n", F.lit(0))).over(upto))
        .select("week", "days_waited", "messages", "known_read", (F.col("known_read") / F.col("messages")).alias("read_share"))
    )
