"""Rapid-duplicate flags kept right while messages stream in, in any order.

A message is flagged if the same text from the same sender came shortly before
it. A new message can therefore only change its own flag and that of the next
one. The job stores what the comparison needs of every message by day. Each
micro-batch adds its rows and runs the batch operator again over the days that
got rows and their neighbours, so late messages count and no message waits in
memory for a watermark. A sender's broadcast spreads over the tasks as it does
in the batch job.

At the end of a run the flags are merged into the audit log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msgflow.operators import audit
from msgflow.schemas import MESSAGES_SCHEMA
from msgflow.session import run_path
from msgflow.sources.buckets import BucketedTable
from msgflow.sources.versioned import VersionedTable, batch_key
from msgflow.streaming.common import file_stream, run_to_end

KEYS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("uuid", T.StringType()),
        T.StructField("masked_from_addr", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("inserted_at", T.TimestampType()),
        T.StructField("same_message", T.BinaryType()),
    ]
)
FLAGS_SCHEMA = T.StructType([*KEYS_SCHEMA.fields, T.StructField("gap_micros", T.LongType())])


def run(
    spark: SparkSession,
    source: str,
    out_root: str,
    audit_log: DataFrame | None,
    run_at: dt.datetime,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Take in the landed message files and return the audit log with all flags up to now."""
    state = VersionedTable(spark, f"{out_root}/state")
    day = F.floor(F.unix_seconds("inserted_at") / 86_400)

    def tables() -> tuple[BucketedTable, BucketedTable]:
        return BucketedTable(state, "keys", KEYS_SCHEMA, day), BucketedTable(state, "flags", FLAGS_SCHEMA, day)

    def update(batch: DataFrame, batch_id: int) -> None:
        if state.has_version(batch_key(batch_id)):
            return
        keys, flags = tables()
        arrived = run_path(spark, "arrived")
        # Messages without a time are neither near another one nor before it.
        audit.message_keys(batch).where("inserted_at IS NOT NULL").write.parquet(arrived)
        new = spark.read.parquet(arrived)
        days = keys.buckets_of(new)
        keys.replace(days, keys.read(days).unionByName(new))
        decided = sorted({*days, *(d + 1 for d in days)})
        near = audit.rapid_repeats(keys.read(sorted({*decided, *(d - 1 for d in days)})))
        flags.replace(decided, near.where(day.isin(decided)))
        state.write_parts({"keys": keys.listed(), "flags": flags.listed()}, key=batch_key(batch_id))

    run_to_end(file_stream(spark, source, MESSAGES_SCHEMA, pattern, max_files_per_trigger), update, f"{out_root}/checkpoint", "append")
    merged = VersionedTable(spark, f"{out_root}/audit_log")
    added = run_path(spark, "new_issues")
    audit.new_log_rows(audit.repeat_issues(tables()[1].read()), audit_log, run_at).write.parquet(added)
    merged.write(audit.keyed_upsert(audit_log, spark.read.parquet(added), "audit_id"))
    return merged.read()
