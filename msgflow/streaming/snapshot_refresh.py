"""The daily refresh as one restartable streaming job.

Landed export lines stream in. Each micro-batch appends them to the landed
table; when a snapshot day newer than the last one processed has both its
messages and its statuses files landed, the job

1. loads that day's messages and statuses (tokens to NULL, typed, quarantined),
2. finds the messages that differ from the last processed snapshot and rebuilds
   the lifecycle rows of these alone,
3. runs the audit checks on them, since the last logged run, and merges new
   issues into the audit log, with the snapshot day at 06:00 UTC as the run time.

An unchanged message can't raise a new issue: it had the same lifecycle row in
the run before, which looked further back. Of the lifecycle table and the log,
only the buckets with changes are written.

Everything a batch writes is one version under the batch id, and the last
processed day is part of it, so a restart resumes where the job stopped and a
replayed batch changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msgflow.operators import audit
from msgflow.operators.changes import differing_ids, lifecycle_of, snapshot_digests
from msgflow.schemas import AUDIT_LOG_SCHEMA, LIFECYCLE_SCHEMA, MESSAGES_SCHEMA, STATUSES_SCHEMA
from msgflow.sources import exports
from msgflow.sources.buckets import BucketedTable, hashed
from msgflow.sources.versioned import AppendOnlyTable, VersionedTable, batch_key
from msgflow.streaming.common import file_stream, run_to_end

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("fields", T.ArrayType(T.StringType())),
    ]
)
PROGRESS_SCHEMA = "day string, lines long, loaded string"
RUN_HOUR = 6


def complete_days(lines: DataFrame) -> dict[str, int]:
    """Snapshot days for which both a messages and a statuses file have landed, with their number of lines."""
    count = lambda prefix: (
        lines.groupBy(exports.snapshot_day_of(prefix).alias("day")).agg(F.count("*").alias("n")).where("day <> ''")
    )
    both = count(exports.MESSAGES_PREFIX).join(count(exports.STATUSES_PREFIX).withColumnRenamed("n", "m"), "day")
    return {r.day: r.n + r.m for r in both.collect()}


def run(
    spark: SparkSession,
    source: str,
    out_root: str,
    prior_log: DataFrame | None,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process landed lines and return the audit log as it stands afterwards."""
    stream = file_stream(spark, source, LINES_SCHEMA, pattern, max_files_per_trigger)
    landed = AppendOnlyTable(spark, f"{out_root}/landed")
    state = VersionedTable(spark, f"{out_root}/state")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        key = batch_key(batch_id)
        if state.has_version(key):
            return
        landed.append(batch, key)
        lines = landed.read(LINES_SCHEMA)
        progress = state.read(part="progress")
        done = tuple(progress.first())[:2] if progress is not None else ("", 0)
        day, landed_lines = max(complete_days(lines).items(), default=("", 0))
        if (day, landed_lines) <= done:  # a day is built again when more of it lands
            return
        # The checked lines are written first and read back, so the lifecycle
        # and audit plans start from plain Parquet scans.
        loaded = VersionedTable(spark, f"{out_root}/loaded/{day}").write_parts(
            {"messages": exports.checked_messages(lines, day=day)[0], "statuses": exports.checked_statuses(lines, day=day)[0]},
            key=key,
        )
        stored = lambda part: spark.read.parquet(f"{loaded}/{part}")
        messages, m_bad = exports.split_checked(stored("messages"), MESSAGES_SCHEMA)
        statuses, s_bad = exports.split_checked(stored("statuses"), STATUSES_SCHEMA)
        snapshot_digests(messages, statuses).write.parquet(f"{loaded}/digests")
        digests = stored("digests")
        before = digests.limit(0) if progress is None else spark.read.parquet(f"{progress.first().loaded}/digests")
        differing_ids(before, digests).write.parquet(f"{loaded}/changed")
        changed = stored("changed")
        lifecycle_of(messages, statuses, changed).write.parquet(f"{loaded}/lifecycle")
        rebuilt = stored("lifecycle")

        lifecycle, log = _tables(state)
        lifecycle.upsert(rebuilt, "original_id", gone=changed.withColumnRenamed("id", "original_id"))
        run_at = dt.datetime.strptime(day, "%Y%m%d").replace(hour=RUN_HOUR, tzinfo=dt.timezone.utc)
        prior = log.read() if progress is not None else prior_log
        added = audit.new_issues(messages, rebuilt, prior, run_at)
        if progress is None:
            log.replace([], audit.keyed_upsert(prior, added, "audit_id"))
        else:
            log.upsert(added, "audit_id")
        state.write_parts(
            {
                "lifecycle": lifecycle.listed(),
                "audit_log": log.listed(),
                "quarantine": m_bad.unionByName(s_bad),
                "progress": spark.createDataFrame([(day, landed_lines, loaded)], PROGRESS_SCHEMA),
            },
            key=key,
        )

    run_to_end(stream, refresh, f"{out_root}/checkpoint", output_mode="append")
    if state.current_path():
        return _tables(state)[1].read()
    return prior_log if prior_log is not None else spark.createDataFrame([], AUDIT_LOG_SCHEMA)


def _tables(state: VersionedTable) -> tuple[BucketedTable, BucketedTable]:
    return (
        BucketedTable(state, "lifecycle", LIFECYCLE_SCHEMA, hashed("original_id")),
        BucketedTable(state, "audit_log", AUDIT_LOG_SCHEMA, hashed("audit_id")),
    )


def lifecycle_table(spark: SparkSession, out_root: str) -> DataFrame | None:
    """The lifecycle table of the last processed snapshot."""
    state = VersionedTable(spark, f"{out_root}/state")
    return _tables(state)[0].read() if state.current_path() else None


def last_day(spark: SparkSession, out_root: str) -> str | None:
    progress = VersionedTable(spark, f"{out_root}/state").read(part="progress")
    return progress.first().day if progress is not None else None
