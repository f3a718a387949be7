"""What differs between the snapshots of two days, and lifecycle tables kept current by it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, StringType, StructField, StructType

from msgflow.operators.lifecycle import message_status_history
from msgflow.schemas import LIFECYCLE_COLUMNS, LIFECYCLE_SCHEMA

CHANGE_SCHEMA = StructType(
    [
        StructField("snapshot_day", DateType()),
        StructField("change", StringType()),
        StructField("changed_columns", ArrayType(StringType())),
        *LIFECYCLE_SCHEMA.fields,
    ]
)


def snapshot_digests(messages: DataFrame, statuses: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """A digest of all that a snapshot holds about each message ``id``: repeated rows count, their order doesn't.

    With ``by``, per value of those columns too. Only the hashes are shuffled.
    """
    row = lambda rows, key: rows.select(*by, F.col(key).alias("id"), F.xxhash64(*[c for c in rows.columns if c not in by]).alias("h"))
    hashes = row(messages, "id").union(row(statuses.where("message_id IS NOT NULL AND status IS NOT NULL"), "message_id"))
    # Halves of the hashes: their sums can't overflow.
    return hashes.groupBy(*by, "id").agg(
        F.count("*").alias("n"),
        F.sum(F.shiftrightunsigned("h", 32)).alias("high"),
        F.sum(F.col("h").bitwiseAND(0xFFFFFFFF)).alias("low"),
    )


def differing_ids(before: DataFrame, after: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The ``id`` (and ``by``) of each message of which two snapshots' digests differ, or only one has any."""
    side = lambda rows, name: rows.select(*by, "id", F.struct("n", "high", "low").alias(name))
    both = side(before, "old").unionByName(side(after, "new"), allowMissingColumns=True)
    last = both.groupBy(*by, "id").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    return last.where("NOT old <=> new").select(*by, "id")


def lifecycle_of(messages: DataFrame, statuses: DataFrame, ids: DataFrame) -> DataFrame:
    """The lifecycle rows of some message ids."""
    some = messages.alias("m").join(ids.alias("i"), F.expr("m.id <=> i.id"), "left_semi")
    events = statuses.join(ids.withColumnRenamed("id", "message_id"), "message_id", "left_semi")
    return message_status_history(some, events)


def daily_lifecycle_changes(messages: DataFrame, statuses: DataFrame, before: DataFrame) -> DataFrame:
    """How the lifecycle table of each ``day`` differs from the one of the day before, as rows of ``CHANGE_SCHEMA``.

    ``messages`` and ``statuses`` hold the snapshots of several days. ``before``
    names the ``day``s to compare, each with the day ``before`` it (NULL:
    nothing is known yet). Lifecycle rows are only built for messages whose
    digests differ between the two days.
    """
    before = F.broadcast(before)  # one row per day
    digests = snapshot_digests(messages, statuses, by=("day",))
    new = digests.join(before.select("day"), "day")
    old = digests.withColumnRenamed("day", "before").join(before.where("before IS NOT NULL"), "before").select(new.columns)
    differ = differing_ids(old, new, by=("day",))

    # A day's message is keyed by both, so all days are built like one table.
    wanted = differ.join(before, "day").select(F.explode(F.array_compact(F.array("day", "before"))).alias("day"), "id").distinct()
    keyed = lambda rows, key: rows.withColumn(key, F.when(F.col(key).isNotNull(), F.struct("day", F.col(key).alias("id"))))
    ids = wanted.select(F.struct("day", "id").alias("id"))
    states = lifecycle_of(keyed(messages.where("id IS NOT NULL"), "id"), keyed(statuses, "message_id"), ids)
    row = F.struct(*[F.col("original_id.id").alias(c) if c == "original_id" else F.col(c) for c in LIFECYCLE_COLUMNS])
    states = states.select(F.col("original_id.day").alias("day"), F.col("original_id.id").alias("id"), row.alias("row"))

    now = states.join(before.select("day"), "day").withColumnRenamed("row", "new")
    then = states.withColumnsRenamed({"day": "before", "row": "old"}).join(before, "before").drop("before")
    pairs = now.unionByName(then, allowMissingColumns=True).groupBy("day", "id").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in LIFECYCLE_COLUMNS]))
    update = F.col("old").isNotNull() & F.col("new").isNotNull()
    return (
        pairs.where("NOT old <=> new")
        .join(differ, ["day", "id"], "left_semi")  # the others are only there for another day's comparison
        .select(
            F.col("day").alias("snapshot_day"),
            F.when(update, "update").when(F.col("old").isNull(), "insert").otherwise("delete").alias("change"),
            F.when(update, differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
            F.coalesce("new", "old").alias("row"),
        )
        .select("snapshot_day", "change", "changed_columns", "row.*")
    )


def last_changes(changes: DataFrame, ids: DataFrame) -> DataFrame:
    """The newest change of each of some message ids: applied to an empty table, they give its current rows."""
    some = changes.join(ids, "original_id", "left_semi")
    newest = some.groupBy("original_id").agg(F.max_by(F.struct(*changes.columns), "snapshot_day").alias("change"))
    return newest.select("change.*")
