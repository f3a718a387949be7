"""Loading the newest landed snapshots and writing TSV snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.operators.changes import CHANGE_SCHEMA, daily_lifecycle_changes, last_changes
from msgflow.operators.history import HISTORY_SCHEMA, daily_states, extend_history
from msgflow.plans.common import table
from msgflow.schemas import LIFECYCLE_SCHEMA, MESSAGES_SCHEMA, STATUSES_SCHEMA
from msgflow.session import run_path
from msgflow.sources import exports, tsv
from msgflow.sources.buckets import BucketedTable, hashed
from msgflow.sources.versioned import VersionedTable


def load_snapshot(
    spark: SparkSession, lines: DataFrame, prefix: str, schema, check, out_root: str
) -> tuple[DataFrame, DataFrame, str]:
    """Parse the newest snapshot once (written as ``checked/<prefix>``), then
    write the typed table, the quarantine and the cleaned TSV snapshot from
    that stored result.

    Layout under ``out_root``: ``checked/``, ``tables/`` and ``quarantine/``
    (versioned Parquet, one folder per prefix) and ``snapshots/<prefix>_<day>`` (TSV).
    """
    checked_lines, day = check(lines)
    checked = VersionedTable(spark, f"{out_root}/checked/{prefix}")
    checked.write(checked_lines)
    good, bad = exports.split_checked(checked.read(), schema)
    typed = VersionedTable(spark, f"{out_root}/tables/{prefix}")
    quarantine = VersionedTable(spark, f"{out_root}/quarantine/{prefix}")
    typed.write(good)
    quarantine.write(bad)
    rows = typed.read()
    tsv.write_snapshot(rows, f"{out_root}/snapshots", prefix, day)
    return rows, quarantine.read(), day


def load_latest_messages(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    rows, _, _ = load_snapshot(
        spark,
        table(spark, data_dir, "export_lines"),
        exports.MESSAGES_PREFIX,
        MESSAGES_SCHEMA,
        exports.checked_messages,
        out_root or run_path(spark, "landing"),
    )
    return rows


def load_latest_statuses(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    rows, _, _ = load_snapshot(
        spark,
        table(spark, data_dir, "export_lines"),
        exports.STATUSES_PREFIX,
        STATUSES_SCHEMA,
        exports.checked_statuses,
        out_root or run_path(spark, "landing"),
    )
    return rows


def tsv_snapshot_write(
    spark: SparkSession, data_dir: str, out_root: str | None = None, prefix: str = "whatsapp_messages", day: str = "20240401"
) -> DataFrame:
    """Write the messages table as the day's TSV snapshot and read it back."""
    base = out_root or run_path(spark, "snapshots")
    tsv.write_snapshot(table(spark, data_dir, "messages"), base, prefix, day)
    return tsv.read_snapshot(spark, base, prefix, day, MESSAGES_SCHEMA)


def message_history(spark: SparkSession, data_dir: str, history_root: str | None = None) -> DataFrame:
    """Every state each message had in the daily exports, from which day to which.

    The history is kept at ``history_root`` with what had landed of each day. A
    later run loads only days that are new or of which more has landed since.
    """
    store = VersionedTable(spark, history_root or run_path(spark, "message_history"))
    day = F.to_date(F.nullif(exports.snapshot_day_of(exports.MESSAGES_PREFIX), F.lit("")), "yyyyMMdd")
    lines = (
        table(spark, data_dir, "landing_lines")
        .where(F.col("file_name").startswith(exports.MESSAGES_PREFIX))
        .withColumn("day", day)
        .where("day IS NOT NULL")
    )
    # One row per export day: small, whatever the exports hold.
    landed = lines.groupBy("day").agg(F.count("*").alias("lines"), F.max("modified_at").alias("modified_at")).collect()
    known, history = set(), spark.createDataFrame([], HISTORY_SCHEMA)
    if store.current_path():
        known, history = set(store.read(part="days").collect()), store.read(part="history")
    changed = [row["day"] for row in landed if row not in known]
    if not changed:
        return history

    loaded = run_path(spark, "checked_days")
    cells = exports.check_cells(lines.where(F.col("day").isin(changed)), MESSAGES_SCHEMA, {"uuid"}, {"uuid"})
    cells.withColumn("day", day).write.parquet(loaded)
    states = daily_states(spark.read.parquet(loaded).where("reason = ''"))
    days = {row["day"]: row for row in [*known, *landed]}
    store.write_parts(
        {
            "history": extend_history(history, [row["day"] for row in known], states, changed),
            "days": spark.createDataFrame(list(days.values()), "day date, lines bigint, modified_at timestamp"),
        }
    )
    return store.read(part="history")


def lifecycle_change_feed(spark: SparkSession, data_dir: str, feed_root: str | None = None) -> DataFrame:
    """How the lifecycle table changed from one daily export to the next.

    ``feed_root`` keeps the changes by day and the current lifecycle table
    (``current_lifecycle``). A later run compares only days of which more has
    landed, and the days that follow them; the table is then brought up to date
    from the changes alone.
    """
    store = VersionedTable(spark, feed_root or run_path(spark, "lifecycle_changes"))
    feed, current = _change_tables(store)
    day = lambda prefix: F.nullif(exports.snapshot_day_of(prefix), F.lit(""))
    lines = table(spark, data_dir, "landing_lines").withColumn(
        "day", F.to_date(F.coalesce(day(exports.MESSAGES_PREFIX), day(exports.STATUSES_PREFIX)), "yyyyMMdd")
    )
    from_messages = F.col("file_name").startswith(exports.MESSAGES_PREFIX)
    landed = lines.where("day IS NOT NULL").groupBy("day").agg(
        F.count("*").alias("lines"), F.max("modified_at").alias("modified_at"), F.count_distinct(from_messages).alias("kinds")
    )
    # One row per complete export day: small, whatever the exports hold.
    days = sorted(landed.where("kinds = 2").drop("kinds").collect())
    known = set(store.read(part="days").collect()) if store.current_path() else set()
    before = {row["day"]: last["day"] if last else None for last, row in zip([None, *days], days)}
    changed = {row["day"] for row in days if row not in known}
    redo = {d: b for d, b in before.items() if d in changed or b in changed}
    if not redo:
        return feed.read()

    loaded, needed = run_path(spark, "checked_days"), [d for d in {*redo, *redo.values()} if d]
    checks = {
        exports.MESSAGES_PREFIX: (MESSAGES_SCHEMA, {"uuid"}, {"uuid"}),
        exports.STATUSES_PREFIX: (STATUSES_SCHEMA, {"uuid", "message_uuid"}, set()),
    }
    typed = []
    for prefix, rules in checks.items():
        rows = lines.where(F.col("day").isin(needed) & F.col("file_name").startswith(prefix))
        checked = exports.check_cells(rows, *rules).where("reason = ''")
        checked.withColumn("day", F.to_date(day(prefix), "yyyyMMdd")).write.parquet(f"{loaded}/{prefix}")
        typed.append(spark.read.parquet(f"{loaded}/{prefix}").drop("file_name", "line_no", "reason"))

    old = feed.read(redone := [(d - dt.date(1970, 1, 1)).days for d in redo]).select("original_id")
    feed.replace(redone, daily_lifecycle_changes(*typed, spark.createDataFrame(list(redo.items()), "day date, before date")))
    touched = old.union(feed.read(redone).select("original_id")).distinct()
    newest = run_path(spark, "newest_changes")
    last_changes(feed.read(), touched).write.parquet(newest)
    newest = spark.read.parquet(newest)
    current.upsert(newest.where("change <> 'delete'"), "original_id", gone=touched)
    store.write_parts(
        {
            "changes": feed.listed(),
            "lifecycle": current.listed(),
            "days": spark.createDataFrame(days, "day date, lines bigint, modified_at timestamp"),
        }
    )
    return feed.read()


def _change_tables(store: VersionedTable) -> tuple[BucketedTable, BucketedTable]:
    by_day = F.datediff("snapshot_day", F.lit(dt.date(1970, 1, 1)))
    return (
        BucketedTable(store, "changes", CHANGE_SCHEMA, by_day),
        BucketedTable(store, "lifecycle", LIFECYCLE_SCHEMA, hashed("original_id")),
    )


def current_lifecycle(spark: SparkSession, feed_root: str) -> DataFrame:
    """The lifecycle table of the newest complete export day, as ``lifecycle_change_feed`` keeps it."""
    return _change_tables(VersionedTable(spark, feed_root))[1].read()
