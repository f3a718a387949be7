"""Engagement reports over the lifecycle table and the raw status events.

Every report is a grouped aggregate that Spark combines map-side, so only
per-group partial results cross the network, and each returns a small
DataFrame (one row per week, day, bin, address, campaign ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.functions.time import micros_between, seconds_between, utc_date, week_start

OUTBOUND = "outbound"
INBOUND = "inbound"
FUNNEL_STATUSES = ("sent", "delivered", "read", "failed")


def _outbound():
    return F.col("direction") == F.lit(OUTBOUND)


def _inbound():
    return F.col("direction") == F.lit(INBOUND)


def weekly_user_trends(lifecycle: DataFrame) -> DataFrame:
    """Per UTC week (Monday): distinct senders plus distinct addressees, and
    distinct inbound senders. Someone who both sends and receives counts twice."""
    rows = lifecycle.filter(F.col("message_created_at").isNotNull()).select(
        week_start(F.col("message_created_at")).alias("week"), "masked_sender", "masked_addressees", "direction"
    )
    return rows.groupBy("week").agg(
        (F.count_distinct("masked_sender") + F.count_distinct("masked_addressees")).cast("bigint").alias("total_users"),
        F.count_distinct(F.when(_inbound(), F.col("masked_sender"))).cast("bigint").alias("active_users"),
    )


def read_fraction(lifecycle: DataFrame) -> DataFrame:
    """Share of outbound, non-failed messages that were read (no status = unread)."""
    eligible = lifecycle.filter(_outbound() & F.col("failed_at").isNull())
    agg = eligible.agg(
        F.count("read_at").alias("read_count"), F.count(F.lit(1)).alias("eligible_count")
    )
    frac = F.try_divide(F.col("read_count").cast("double"), F.col("eligible_count").cast("double"))
    return agg.select(
        "read_count",
        "eligible_count",
        frac.alias("read_fraction"),
        F.when(frac.isNotNull(), F.format_string("%.2f%%", frac * 100)).alias("read_fraction_text"),
    )


def time_to_read_histogram(lifecycle: DataFrame, bin_seconds: float = 60) -> DataFrame:
    """Counts of exact sent-to-read delays in fixed-width bins (negative delays kept)."""
    if bin_seconds <= 0:
        raise ValueError("bin_seconds must be positive")
    rows = lifecycle.filter(
        _outbound() & F.col("failed_at").isNull() & F.col("read_at").isNotNull() & F.col("sent_at").isNotNull()
    )
    delay = seconds_between(F.col("sent_at"), F.col("read_at"))
    binned = rows.select(F.floor(delay / F.lit(float(bin_seconds))).cast("bigint").alias("bin"))
    return binned.groupBy("bin").agg(F.count(F.lit(1)).alias("messages")).select(
        "bin", (F.col("bin") * F.lit(float(bin_seconds))).cast("double").alias("bin_start_seconds"), "messages"
    )


def recent_outbound_statuses(lifecycle: DataFrame, days: int = 7) -> DataFrame:
    """Sent, delivered, read and failed counts of outbound messages created in the
    last ``days`` days of data (the cutoff is taken over both directions)."""
    latest = lifecycle.select(F.max("message_created_at")).scalar()
    cutoff = latest - F.make_interval(days=F.lit(days))
    recent = lifecycle.filter(_outbound() & (F.col("message_created_at") >= cutoff))
    counts = recent.agg(*[F.count(f"{s}_at").alias(s) for s in FUNNEL_STATUSES])
    stacked = counts.unpivot([], list(FUNNEL_STATUSES), "status", "messages")
    return stacked.select("status", F.col("messages").cast("bigint"))


def contact_engagement_summary(lifecycle: DataFrame) -> DataFrame:
    """Per contact address: outbound messages received (read, failed) and inbound sent."""
    address = F.when(_outbound(), F.col("masked_addressees")).when(_inbound(), F.col("masked_sender"))
    rows = lifecycle.select(
        address.alias("address"), "direction", "read_at", "failed_at", "message_created_at"
    ).filter(F.col("address").isNotNull())
    out, inb = _outbound(), _inbound()
    return rows.groupBy("address").agg(
        F.count(F.when(out, F.lit(1))).alias("outbound_messages"),
        F.count(F.when(out & F.col("read_at").isNotNull(), F.lit(1))).alias("read_messages"),
        F.count(F.when(out & F.col("failed_at").isNotNull(), F.lit(1))).alias("failed_messages"),
        F.count(F.when(inb, F.lit(1))).alias("inbound_messages"),
        F.max(F.when(inb, F.col("message_created_at"))).alias("last_inbound_at"),
    )


def daily_status_funnel(lifecycle: DataFrame) -> DataFrame:
    """Per UTC day between the first and last outbound day: outbound messages and
    how many reached each status; days without messages show zeros."""
    rows = lifecycle.filter(_outbound() & F.col("message_created_at").isNotNull()).select(
        utc_date(F.col("message_created_at")).alias("day"), *[f"{s}_at" for s in FUNNEL_STATUSES]
    )
    per_day = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("outbound"), *[F.count(f"{s}_at").alias(s) for s in FUNNEL_STATUSES]
    )
    # The spine has one row per calendar day of the span: bounded by the span, not the data.
    span = per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = days.join(per_day, on="day", how="left")
    return filled.select(
        "day", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("outbound", *FUNNEL_STATUSES)]
    )


def late_status_report(statuses: DataFrame, late_after_seconds: int = 86_400) -> DataFrame:
    """Per UTC day of arrival: status events that arrived more than a day after
    they happened, their distinct messages and the worst delay in seconds."""
    delay = micros_between(F.col("timestamp"), F.col("inserted_at"))
    late = statuses.select(
        utc_date(F.col("inserted_at")).alias("arrival_day"), "message_id", delay.alias("_delay")
    ).filter(F.col("_delay") > F.lit(late_after_seconds * 1_000_000))
    return late.groupBy("arrival_day").agg(
        F.count(F.lit(1)).alias("late_events"),
        F.count_distinct("message_id").alias("distinct_messages"),
        (F.max("_delay").cast("double") / F.lit(1e6)).alias("max_delay_seconds"),
    )


def duplicate_hotspots(flagged: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` (sender, direction) pairs with the most rapid-duplicate flags."""
    counted = flagged.groupBy("masked_from_addr", "direction").agg(
        F.count(F.lit(1)).alias("flags"), F.count_distinct("same_message").alias("distinct_contents")
    )
    return counted.orderBy(
        F.col("flags").desc(), F.col("masked_from_addr").asc_nulls_first(), F.col("direction").asc_nulls_first()
    ).limit(top)


def daily_active_senders(lifecycle: DataFrame) -> DataFrame:
    """Per UTC day with inbound messages: distinct inbound senders, inbound
    messages and the first inbound time of the day."""
    inbound = lifecycle.filter(_inbound() & F.col("message_created_at").isNotNull())
    return inbound.groupBy(utc_date(F.col("message_created_at")).alias("day")).agg(
        F.count_distinct("masked_sender").alias("active_senders"),
        F.count(F.lit(1)).alias("inbound_messages"),
        F.min("message_created_at").alias("first_inbound_at"),
    )


def template_broadcast_report(lifecycle: DataFrame, min_recipients: int = 2) -> DataFrame:
    """Outbound texts one sender sent to at least ``min_recipients`` distinct
    addressees: messages, recipients, how many were read, the read share and
    the first and last send time. Texts compare exactly (templates keep their
    placeholders). One sender broadcasting one text is a hot group, which the
    grouped aggregate combines map-side."""
    sent = lifecycle.filter(_outbound() & F.col("content").isNotNull())
    agg = sent.groupBy("masked_sender", "content").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("masked_addressees").alias("recipients"),
        F.count("read_at").alias("read_messages"),
        F.min("message_created_at").alias("first_sent_at"),
        F.max("message_created_at").alias("last_sent_at"),
    )
    agg = agg.filter(F.col("recipients") >= min_recipients)
    return agg.select(
        "masked_sender",
        "content",
        "messages",
        "recipients",
        "read_messages",
        F.try_divide(F.col("read_messages").cast("double"), F.col("messages").cast("double")).alias("read_share"),
        "first_sent_at",
        "last_sent_at",
    )
