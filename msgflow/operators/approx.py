"""Estimates in small fixed memory per group: mergeable sketches that Spark
combines map-side, so a group's state never grows with its rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgflow.functions.time import seconds_between, week_start

# HLL sketch size (2^14 registers): about 0.8% standard error, so 5% is six of
# them away, and exact counting while a sketch still holds few values.
HLL_LG_K = 14
# Rank accuracy of the quantile sketch (relative rank error about 1/10000).
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: Column) -> Column:
    """Estimated distinct non-NULL values. The sketch skips empty strings, so
    every value gets a one-character prefix first and '' still counts."""
    value = F.concat(F.lit("v"), col.cast("string"))
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, HLL_LG_K)).cast("double")


def approx_weekly_users(lifecycle: DataFrame) -> DataFrame:
    rows = lifecycle.filter(F.col("message_created_at").isNotNull()).select(
        week_start(F.col("message_created_at")).alias("week"), "masked_sender", "masked_addressees", "direction"
    )
    inbound_sender = F.when(F.col("direction") == "inbound", F.col("masked_sender"))
    return rows.groupBy("week").agg(
        (approx_distinct(F.col("masked_sender")) + approx_distinct(F.col("masked_addressees"))).alias("total_users_est"),
        F.coalesce(approx_distinct(inbound_sender), F.lit(0.0)).alias("active_users_est"),
    )


def approx_time_to_read_quantiles(lifecycle: DataFrame) -> DataFrame:
    rows = lifecycle.filter(
        (F.col("direction") == "outbound")
        & F.col("failed_at").isNull()
        & F.col("sent_at").isNotNull()
        & F.col("read_at").isNotNull()
        & F.col("message_created_at").isNotNull()
    ).select(
        week_start(F.col("message_created_at")).alias("week"),
        seconds_between(F.col("sent_at"), F.col("read_at")).alias("delay"),
    )
    q = F.percentile_approx("delay", [0.5, 0.9], QUANTILE_ACCURACY)
    agg = rows.groupBy("week").agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"))
    return agg.select("week", "messages", F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p90_seconds"))


def approx_distinct_contacts_per_number(statuses: DataFrame, messages: DataFrame) -> DataFrame:
    """Distinct addressees reached per service number through its 'sent' events.

    A number whose messages have no addressee still appears, with 0.
    Both sides are reduced to distinct keys before the join, so repeated events
    and message versions do not multiply the joined rows.
    """
    sent = (
        statuses.filter((F.col("status") == "sent") & F.col("message_id").isNotNull())
        .select("number_id", "message_id")
        .distinct()
    )
    addressed = messages.select(F.col("id").alias("message_id"), "masked_addressees").distinct()
    joined = sent.join(addressed, on="message_id", how="inner")
    return joined.groupBy("number_id").agg(approx_distinct(F.col("masked_addressees")).alias("contacts_est"))
