"""Tables updated by bucket, and lifecycle tables kept current by what changed."""

from __future__ import annotations

import glob

import pytest
from helpers import message, messages_df, status, statuses_df, uid

from msgflow.operators.changes import differing_ids, snapshot_digests
from msgflow.operators.lifecycle import message_status_history
from msgflow.plans import audit_jobs, load_jobs
from msgflow.plans.load_jobs import current_lifecycle, lifecycle_change_feed
from msgflow.schemas import LIFECYCLE_COLUMNS, MESSAGES_SCHEMA, STATUSES_SCHEMA
from msgflow.sources import exports
from msgflow.sources.buckets import BucketedTable, hashed
from msgflow.sources.tables import read_table
from msgflow.sources.versioned import VersionedTable
from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_rewrites_only_touched_buckets(spark, scratch):
    store = VersionedTable(spark, f"{scratch}/t")
    open_ = lambda: BucketedTable(store, "rows", SCHEMA, hashed("k", 8))
    files = lambda: set(glob.glob(f"{scratch}/t/rows/*/*/*.parquet"))
    df = lambda *rows: spark.createDataFrame(rows, SCHEMA)

    table = open_()
    assert table.read().count() == 0
    table.replace([], df(*[(str(i), i) for i in range(100)], (None, -1), ("5", 500)))
    assert open_().read().count() == 0  # nothing shows before the version is written
    store.write_parts({"rows": table.listed()})
    first, folders = files(), open_().folders
    assert open_().read().count() == 102 and len(folders) == 8

    table = open_()
    table.upsert(df(("5", 5), ("5", 55), ("new", 1)), "k", gone=df(("7", 0), (None, 0)).select("k"))
    store.write_parts({"rows": table.listed()})
    touched = set(table.buckets_of(df(("5", 0), ("new", 0), ("7", 0), (None, 0))))
    assert {b for b, f in open_().folders.items() if f != folders.get(b)} == touched and len(touched) < 8
    assert len(files() - first) == len(touched)
    want = [(str(i), i) for i in range(100) if i not in (5, 7)] + [("5", 5), ("5", 55), ("new", 1)]
    assert sorted(map(tuple, open_().read().collect())) == sorted(want)

    table.upsert(df(), "k")
    assert len(files() - first) == len(touched)


def test_audit_log_rerun_writes_no_bucket(spark, small_dir, scratch):
    first = audit_jobs.refresh_audit_log(spark, small_dir, f"{scratch}/log")
    files = lambda: set(glob.glob(f"{scratch}/log/audit_log/*/*/*.parquet"))
    rows, before = first.collect(), files()
    assert sorted(map(str, audit_jobs.refresh_audit_log(spark, small_dir, f"{scratch}/log").collect())) == sorted(map(str, rows))
    assert files() == before


def test_differing_ids(spark):
    a = [message(1, uid(1)), message(2, uid(2)), message(2, uid(2)), message(3, uid(3)), message(None, uid(4))]
    b = [message(2, uid(2)), message(1, uid(1)), message(3, uid(3)), message(5, uid(5))]
    events = [status(1, 1, "sent", 5), status(2, 3, "sent", 5)]
    before = snapshot_digests(messages_df(spark, a), statuses_df(spark, events))
    after = snapshot_digests(messages_df(spark, b), statuses_df(spark, [events[0], status(2, 3, "sent", 6)]))
    assert {r.id for r in differing_ids(before, after).collect()} == {None, 2, 3, 5}
    assert differing_ids(after, after).isEmpty()


def _tables_by_day(spark, lines, scratch):
    """The whole lifecycle table of each day on which both exports landed."""
    names = [r[0] for r in lines.select("file_name").distinct().collect()]
    days = {p: {n.split("_")[2][:8] for n in names if n.startswith(p)} for p in ("whatsapp_messages", "whatsapp_statuses")}
    for day in sorted(set.intersection(*days.values())):
        path = f"{scratch}/{day}"
        exports.checked_messages(lines, day)[0].write.parquet(f"{path}/m")
        exports.checked_statuses(lines, day)[0].write.parquet(f"{path}/s")
        messages = exports.split_checked(spark.read.parquet(f"{path}/m"), MESSAGES_SCHEMA)[0].where("id IS NOT NULL")
        statuses = exports.split_checked(spark.read.parquet(f"{path}/s"), STATUSES_SCHEMA)[0]
        yield day, {r.original_id: tuple(r) for r in message_status_history(messages, statuses).select(LIFECYCLE_COLUMNS).collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_holds_exactly_the_differences_between_days(spark, data_root, scratch, folder):
    data_dir = f"{data_root}/{folder}"
    feed = {}
    for r in lifecycle_change_feed(spark, data_dir, f"{scratch}/feed").collect():
        key = (r.snapshot_day.strftime("%Y%m%d"), r.original_id)
        assert key not in feed
        feed[key] = (r.change, r.changed_columns, tuple(r)[3:])
    want, before = {}, {}
    for day, rows in _tables_by_day(spark, read_table(spark, data_dir, "landing_lines"), scratch):
        for i in before.keys() | rows.keys():
            old, new = before.get(i), rows.get(i)
            if old != new:
                columns = [c for c, a, b in zip(LIFECYCLE_COLUMNS, old, new) if a != b] if old and new else []
                want[day, i] = ("update" if old and new else "insert" if new else "delete", columns, new or old)
        before = rows
    assert feed == want and {c for c, *_ in feed.values()} == {"insert", "update", "delete"}
    assert {r.original_id: tuple(r) for r in current_lifecycle(spark, f"{scratch}/feed").collect()} == before


@pytest.mark.parametrize("first", ["file_name < 'whatsapp_messages_20240318'", "file_name NOT LIKE '%0317%'", "file_name NOT LIKE '%-001.tsv'"])
def test_files_that_land_late_correct_feed_and_table(spark, small_dir, scratch, first):
    read_table(spark, small_dir, "landing_lines").where(first).write.parquet(f"{scratch}/early/landing_lines.parquet")
    lifecycle_change_feed(spark, f"{scratch}/early", f"{scratch}/feed")
    late = lifecycle_change_feed(spark, small_dir, f"{scratch}/feed")
    once = lifecycle_change_feed(spark, small_dir, f"{scratch}/once")
    assert same(late, once)
    assert same(current_lifecycle(spark, f"{scratch}/feed"), current_lifecycle(spark, f"{scratch}/once"))
    before = VersionedTable(spark, f"{scratch}/feed").current_path()
    load_jobs.lifecycle_change_feed(spark, small_dir, f"{scratch}/feed")
    assert VersionedTable(spark, f"{scratch}/feed").current_path() == before
