"""The lifecycle table maintained from two streams: message versions and status events.

Both streams are read as one tagged union so a single query (one checkpoint)
orders all updates. Each micro-batch:

* merges the new versions into the latest-version table (the latest of the
  stored winner and the new versions is the latest overall),
* merges the new events into the status-pivot table (maxima combine),
* rebuilds the lifecycle rows of every message id the batch touched and
  replaces them in the lifecycle table.

A status that arrives before its message waits in the pivot table and is
applied when the message arrives. Only the buckets of the tables that hold
touched ids are read and written. All three tables form one version under the
batch id, so a replay after a restart applies nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampType

from msgflow.operators.lifecycle import (
    PIVOT_STATUSES,
    STAGED_MESSAGE_COLUMNS,
    lifecycle_rows,
    merge_pivots,
    pick_latest,
    stage_messages,
    status_pivot,
)
from msgflow.schemas import LIFECYCLE_COLUMNS, LIFECYCLE_SCHEMA, MESSAGES_SCHEMA, STATUSES_SCHEMA
from msgflow.session import run_path
from msgflow.sources.buckets import BucketedTable, hashed
from msgflow.sources.versioned import VersionedTable, batch_key
from msgflow.streaming.common import file_stream, run_to_end

_KIND = "_kind"
_TYPES = {"message_id": "id", "message_uuid": "uuid", "masked_sender": "masked_from_addr"}
_LATEST_SCHEMA = StructType([StructField(c, MESSAGES_SCHEMA[_TYPES.get(c, c)].dataType) for c in STAGED_MESSAGE_COLUMNS])
_PIVOT_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        *[StructField(f"{status}_at", TimestampType()) for status in PIVOT_STATUSES],
        StructField("is_deleted_status", IntegerType()),
    ]
)


def _tagged(df: DataFrame, kind: str, prefix: str) -> DataFrame:
    return df.select(F.lit(kind).alias(_KIND), *[F.col(c).alias(f"{prefix}{c}") for c in df.columns])


def _untag(batch: DataFrame, kind: str, prefix: str, schema) -> DataFrame:
    rows = batch.filter(F.col(_KIND) == kind)
    return rows.select(*[F.col(f"{prefix}{f.name}").alias(f.name) for f in schema.fields])


def run(
    spark: SparkSession,
    messages_source: str,
    statuses_source: str,
    out_root: str,
    messages_pattern: str | None = None,
    statuses_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    m = file_stream(spark, messages_source, MESSAGES_SCHEMA, messages_pattern, max_files_per_trigger)
    s = file_stream(spark, statuses_source, STATUSES_SCHEMA, statuses_pattern, max_files_per_trigger)
    union = _tagged(m, "m", "m_").unionByName(_tagged(s, "s", "s_"), allowMissingColumns=True)
    store = VersionedTable(spark, f"{out_root}/tables")

    def tables() -> list[BucketedTable]:
        return [
            BucketedTable(store, "latest", _LATEST_SCHEMA, hashed("message_id")),
            BucketedTable(store, "pivot", _PIVOT_SCHEMA, hashed("message_id")),
            BucketedTable(store, "lifecycle", LIFECYCLE_SCHEMA, hashed("original_id")),
        ]

    def update(batch: DataFrame, batch_id: int) -> None:
        key = batch_key(batch_id)
        if store.has_version(key):
            return
        # Written first, as each is read several times.
        folder = run_path(spark, "upsert")

        def stored(rows: DataFrame, name: str) -> DataFrame:
            rows.write.parquet(f"{folder}/{name}")
            return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

        versions = stored(stage_messages(_untag(batch, "m", "m_", MESSAGES_SCHEMA)), "versions")
        events = stored(status_pivot(_untag(batch, "s", "s_", STATUSES_SCHEMA)), "events")
        touched = stored(versions.select("message_id").union(events.select("message_id")).distinct(), "touched")

        latest, pivot, lifecycle = tables()
        buckets = latest.buckets_of(touched)
        known = lambda table: table.read(buckets).join(touched, "message_id", "left_semi")
        newest = stored(pick_latest(known(latest).unionByName(versions)), "newest")
        times = stored(merge_pivots(known(pivot).unionByName(events)), "times")
        rows = stored(lifecycle_rows(newest, times).select(*LIFECYCLE_COLUMNS), "rows")
        latest.upsert(newest, "message_id")
        pivot.upsert(times, "message_id")
        lifecycle.upsert(rows, "original_id")
        store.write_parts({"latest": latest.listed(), "pivot": pivot.listed(), "lifecycle": lifecycle.listed()}, key=key)

    run_to_end(union, update, f"{out_root}/checkpoint", output_mode="append")
    return tables()[2].read()
