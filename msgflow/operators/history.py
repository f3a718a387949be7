"""One history of every message from daily full exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from msgflow.operators.lifecycle import pick_latest, stage_messages
from msgflow.schemas import MESSAGES_SCHEMA

COLUMNS = [f.name for f in MESSAGES_SCHEMA.fields]
HISTORY_SCHEMA = MESSAGES_SCHEMA.simpleString()[len("struct<") : -1].replace(":", " ") + ", valid_from date, valid_to date"


def daily_states(messages: DataFrame) -> DataFrame:
    """The latest version of each message id per ``day``; rows without an id are left out."""
    latest = pick_latest(stage_messages(messages.where("id IS NOT NULL"), keep=("day",)), within=("day",))
    named = latest.withColumnsRenamed({"message_id": "id", "message_uuid": "uuid", "masked_sender": "masked_from_addr"})
    return named.select(*COLUMNS, "day")


def extend_history(history: DataFrame, known_days: list[dt.date], states: DataFrame, new_days: list[dt.date]) -> DataFrame:
    """Add the states of ``new_days`` to a history that covers ``known_days``.

    One row per state of a message: its values, the first day it was seen
    (``valid_from``) and the next export day without it (``valid_to``, NULL if
    it still stands). New days may lie anywhere, and a day that is given again
    replaces what was known of it. States that ended before the first new day
    pass through untouched, without a shuffle.
    """
    spark = history.sparkSession
    start = min(new_days)
    days = sorted({*known_days, *new_days})
    following = spark.createDataFrame(list(zip(days, [*days[1:], None], strict=True)), "valid_from date, valid_to date")

    settled = history.where(F.col("valid_to") < F.lit(start))
    open_ = history.where(F.col("valid_to").isNull() | (F.col("valid_to") >= F.lit(start)))
    before = open_.where(F.col("valid_from") < F.lit(start)).withColumn("valid_to", F.lit(start))
    single_days = states.withColumnRenamed("day", "valid_from")
    if kept := [d for d in known_days if d > start and d not in new_days]:
        stands = lambda d: (d >= F.col("valid_from")) & (F.col("valid_to").isNull() | (d < F.col("valid_to")))
        later = open_.withColumn("valid_from", F.explode(F.filter(F.array(*map(F.lit, kept)), stands))).drop("valid_to")
        single_days = single_days.unionByName(later)
    pieces = before.unionByName(single_days.join(F.broadcast(following), "valid_from"))

    # A piece goes on with the one before it if no export day lies between and all values are equal.
    w = Window.partitionBy("id").orderBy("valid_from")
    values = F.struct(*COLUMNS)
    goes_on = F.col("_until").eqNullSafe(F.col("valid_from")) & F.lag(values).over(w).eqNullSafe(values)
    starts = (
        pieces.withColumn("_until", F.lag("valid_to").over(w))
        .withColumn("_goes_on", goes_on)
        .withColumn("_end", F.last("valid_to").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .where(~F.col("_goes_on"))
    )
    last = F.lead(F.lit(True)).over(w).isNull()
    merged = starts.withColumn("valid_to", F.when(last, F.col("_end")).otherwise(F.lead("_until").over(w)))
    return settled.unionByName(merged.select(*settled.columns))
