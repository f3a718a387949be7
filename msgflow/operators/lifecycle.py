"""The message lifecycle: staging, latest versions, status pivot and their join.

    messages --stage_messages--> latest_message_version --+
                                                          +--> message_status_history
    statuses --status_pivot-----------------------------------+

``latest_message_version`` and ``status_pivot`` both end in a shuffle on the
message id, so the left join between them reuses that partitioning and each
side is shuffled exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from msgflow.functions.time import whole_seconds_between
from msgflow.operators.ordering import number_in_groups

# Status values that get their own lifecycle column, and the deletion marker.
PIVOT_STATUSES = ("sent", "delivered", "read", "failed")
DELETED_STATUS = "deleted"

STAGED_MESSAGE_COLUMNS = [
    "message_id",
    "message_uuid",
    "message_type",
    "masked_addressees",
    "masked_author",
    "masked_sender",
    "direction",
    "source_type",
    "external_id",
    "external_timestamp",
    "is_deleted",
    "last_status",
    "last_status_timestamp",
    "content",
    "author_type",
    "rendered_content",
    "inserted_at",
    "updated_at",
]


def stage_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw message rows with staged names (id, uuid and sender renamed), and the
    further columns ``keep``; no filter."""
    renamed = messages.withColumnsRenamed(
        {"id": "message_id", "uuid": "message_uuid", "masked_from_addr": "masked_sender"}
    )
    return renamed.select(*STAGED_MESSAGE_COLUMNS, *keep)


def tie_breakers(columns: list[str], used: list[str]) -> list:
    """The remaining columns, ascending with NULL first: a total order, so that
    rows tied on every key still resolve the same way on every run."""
    return [F.col(c).asc_nulls_first() for c in columns if c not in used]


def version_order() -> list:
    """Newest version first: NULL inserted_at counts as newest, then the greatest
    updated_at, then the smallest uuid (then the other columns)."""
    keys = [
        F.col("inserted_at").desc_nulls_first(),
        F.col("updated_at").desc_nulls_first(),
        F.col("message_uuid").asc_nulls_last(),
    ]
    return keys + tie_breakers(STAGED_MESSAGE_COLUMNS, ["inserted_at", "updated_at", "message_uuid"])


def latest_message_version(messages: DataFrame) -> DataFrame:
    """One row per message id: its latest version, with staged column names.

    Planned as a top-1 window, which Spark runs as a partial group limit before
    the shuffle on the id and a final one after it.
    """
    return pick_latest(stage_messages(messages))


def pick_latest(staged: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """The latest of staged message versions per id (and per value of the columns
    ``within``); the choice is a total order, so picking from any split of the
    versions and then again from the winners gives the same row."""
    w = Window.partitionBy(*within, "message_id").orderBy(*version_order())
    return (
        staged.withColumn("_version_rank", F.row_number().over(w))
        .filter(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def stage_statuses(statuses: DataFrame) -> DataFrame:
    """Status events with a non-NULL status, renamed, numbered by time per message uuid."""
    kept = statuses.filter(F.col("status").isNotNull())
    staged = kept.select(
        F.col("id").alias("status_id"),
        F.col("uuid").alias("status_uuid"),
        F.lower("message_uuid").alias("message_uuid"),
        "message_id",
        "number_id",
        "status",
        "updated_at",
        F.col("timestamp").alias("status_timestamp"),
        F.col("inserted_at").alias("status_inserted_at"),
    )
    order = [F.col("status_timestamp").asc_nulls_last(), F.col("status_id").asc_nulls_last()]
    order += tie_breakers(staged.columns, ["status_timestamp", "status_id", "message_uuid"])
    places = [F.unix_micros("status_timestamp"), F.col("status_id")]
    return number_in_groups(staged, "message_uuid", places, order, "status_sequence")


def status_pivot(statuses: DataFrame) -> DataFrame:
    """One row per message id: latest time of each pivoted status and a deletion flag.

    A plain grouped aggregate, so Spark combines map-side before the shuffle.
    """
    kept = statuses.filter(F.col("status").isNotNull() & F.col("message_id").isNotNull())
    aggs = [
        F.max(F.when(F.col("status") == s, F.col("timestamp"))).alias(f"{s}_at") for s in PIVOT_STATUSES
    ]
    aggs.append(
        F.max(F.when(F.col("status") == DELETED_STATUS, F.lit(1)).otherwise(F.lit(0)))
        .cast("int")
        .alias("is_deleted_status")
    )
    return kept.groupBy("message_id").agg(*aggs)


def message_status_history(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """The lifecycle table: one row per message id with its latest version and status times.

    Messages without statuses stay (times NULL, ``has_delete_log`` 0); statuses
    of unknown ids are dropped by the left join.
    """
    return lifecycle_rows(latest_message_version(messages), status_pivot(statuses))


def message_status_timeline(lifecycle: DataFrame, statuses: DataFrame) -> DataFrame:
    """Each lifecycle message with all its status events in order of time.

    Events equal in every column count once; other repeats stay. A message
    without events has an empty list. Spark removes repeats before the shuffle
    on the message id.
    """
    order = ["timestamp", "id", "uuid", "status"]
    rest = [c for c in statuses.columns if c not in order]
    lists = (
        statuses.where(F.col("status").isNotNull() & F.col("message_id").isNotNull())
        .groupBy(F.col("message_id").alias("original_id"))
        .agg(F.sort_array(F.collect_set(F.struct(*order, *rest))).alias("events"))
    )
    entry = lambda e: F.struct(e["status"].alias("status"), e["timestamp"].alias("status_at"), e["uuid"].alias("status_uuid"))
    return (
        lifecycle.select("original_id", "uuid", "direction")
        .join(lists, "original_id", "left")
        .withColumn("history", F.transform(F.coalesce("events", F.array().cast(lists.schema["events"].dataType)), entry))
        .withColumn("last_status", F.try_element_at("history", F.lit(-1))["status"])
        .drop("events")
    )


def merge_pivots(pivots: DataFrame) -> DataFrame:
    """Combine partial status pivots of the same ids (latest times, any deletion)."""
    return pivots.groupBy("message_id").agg(
        *[F.max(f"{s}_at").alias(f"{s}_at") for s in PIVOT_STATUSES],
        F.max("is_deleted_status").cast("int").alias("is_deleted_status"),
    )


def lifecycle_rows(latest: DataFrame, pivot: DataFrame) -> DataFrame:
    """Lifecycle rows from latest staged versions and their status pivot."""
    joined = latest.join(pivot, on="message_id", how="left")
    return joined.select(
        F.lower("message_uuid").alias("uuid"),
        F.col("message_id").alias("original_id"),
        "content",
        "rendered_content",
        "message_type",
        "direction",
        "masked_addressees",
        "masked_sender",
        F.col("inserted_at").alias("message_created_at"),
        "sent_at",
        "delivered_at",
        "read_at",
        "failed_at",
        whole_seconds_between(F.col("sent_at"), F.col("read_at")).cast("bigint").alias("seconds_to_read"),
        F.coalesce(F.col("is_deleted_status"), F.lit(0)).cast("int").alias("has_delete_log"),
    )
