"""Who the service reaches: contacts by district and language, and retention after enrolment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _label(column: str) -> Column:
    """A district or language name without outer spaces, in small letters; '' becomes NULL."""
    return F.nullif(F.lower(F.trim(F.col(column))), F.lit(""))


def reach_by_district(lifecycle: DataFrame, contacts: DataFrame) -> DataFrame:
    """Enrolled addresses, messages to them and their reactions, per district and
    language (``level`` 'language'), per district ('district') and overall ('all').

    An address takes district and language from its newest contact. Messages are
    summed per address before they meet the contacts, so a very busy address is
    one row in the join. The overall row is there without any contacts too.
    """
    homes = (
        contacts.groupBy(F.col("masked_addr").alias("address"))
        .agg(F.max_by(F.struct("district", "language"), F.struct("registered_at", "contact_id")).alias("home"))
        .select("address", "home.*")
        .select("address", _label("district").alias("district"), _label("language").alias("language"))
    )
    outbound, inbound = F.col("direction") == "outbound", F.col("direction") == "inbound"
    sent_well = outbound & F.col("failed_at").isNull()
    one = lambda condition: F.coalesce(condition, F.lit(False)).cast("long")
    traffic = (
        lifecycle.where(outbound | inbound)
        .select(
            F.when(outbound, F.col("masked_addressees")).otherwise(F.col("masked_sender")).alias("address"),
            one(outbound).alias("messages"),
            one(outbound & (F.col("delivered_at").isNotNull() | F.col("read_at").isNotNull())).alias("reached"),
            one(inbound).alias("writers"),
            one(sent_well).alias("countable"),
            one(sent_well & F.col("read_at").isNotNull()).alias("read"),
        )
        .groupBy("address")
        .agg(
            F.sum("messages").alias("messages"),
            F.max("reached").alias("reached"),
            F.max("writers").alias("writers"),
            F.sum("countable").alias("countable"),
            F.sum("read").alias("read"),
        )
    )
    counts = ["enrolled", "messages", "reached", "writers", "countable", "read"]
    fine = (
        homes.withColumn("enrolled", F.lit(1))
        .join(traffic, "address", "left")
        .groupBy("district", "language")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    )
    levels = fine.select(
        F.inline(
            F.array(
                F.struct(F.lit("language").alias("level"), "district", "language"),
                F.struct(F.lit("district").alias("level"), "district", F.lit(None).cast("string").alias("language")),
            )
        ),
        *counts,
    )
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts]
    nothing = F.lit(None).cast("string")
    overall = fine.agg(*sums).select(
        F.lit("all").alias("level"), nothing.alias("district"), nothing.alias("language"), *counts
    )
    return (
        levels.groupBy("level", "district", "language")
        .agg(*sums)
        .union(overall)
        .withColumn("read_share", F.try_divide(F.col("read").cast("double"), F.col("countable")))
        .drop("countable", "read")
    )


def _month(column: str) -> Column:
    """Calendar months since year 0."""
    return F.year(column) * 12 + F.month(column) - 1


def enrolment_retention(lifecycle: DataFrame, contacts: DataFrame) -> DataFrame:
    """Per month of enrolment and number of months since, how many contacts wrote in.

    Contacts that share an address count as one, enrolled with the earliest.
    Months without activity are included up to the last month in which any
    enrolled address is active.
    """
    enrolled = contacts.groupBy(F.col("masked_addr").alias("address")).agg(
        F.min(_month("registered_at")).alias("joined")
    )
    writing = (
        lifecycle.where((F.col("direction") == "inbound") & F.col("message_created_at").isNotNull())
        .select(F.col("masked_sender").alias("address"), _month("message_created_at").alias("month"))
        .distinct()
    )
    active = enrolled.join(writing, "address").groupBy("joined", "month").agg(F.count("*").alias("active"))
    last = active.agg(F.max("month")).scalar()
    cohorts = enrolled.groupBy("joined").agg(F.count("*").alias("enrolled")).withColumn("last", last)
    return (
        cohorts.where("joined <= last")
        .select("joined", "enrolled", F.explode(F.expr("sequence(joined, last)")).alias("month"))
        .join(active, ["joined", "month"], "left")
        .select(
            F.make_date(F.floor(F.col("joined") / 12).cast("int"), F.col("joined") % 12 + 1, F.lit(1)).alias("enrolment_month"),
            (F.col("month") - F.col("joined")).cast("int").alias("month_number"),
            "enrolled",
            F.coalesce("active", F.lit(0)).alias("active"),
        )
        .withColumn("active_share", F.col("active") / F.col("enrolled"))
    )
