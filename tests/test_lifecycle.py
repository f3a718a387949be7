"""Lifecycle table: version choice, status pivot, second boundaries."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import at, message, messages_df, naive, status, statuses_df, uid
from msgflow.operators import lifecycle, reports


def test_null_insertion_time_wins_and_ties_resolve(spark):
    rows = [
        message(1, uid(1), inserted=0, content="old"),
        message(1, uid(2), inserted=None, content="null wins"),
        message(2, uid(4), inserted=5, content="b"),
        message(2, uid(3), inserted=5, content="a"),
    ]
    latest = {r.message_id: r for r in lifecycle.latest_message_version(messages_df(spark, rows)).collect()}
    assert latest[1].content == "null wins"
    assert latest[2].message_uuid == uid(3)


def test_pivot_keeps_latest_times_and_deletion(spark):
    rows = [
        status(1, 10, "sent", 1),
        status(2, 10, "read", 5),
        status(3, 10, "read", 9),
        status(4, 10, "deleted", 20),
        status(5, 10, None, 30),
        status(6, 11, "enqueued", 1),
        status(7, None, "sent", 1),
    ]
    piv = {r.message_id: r for r in lifecycle.status_pivot(statuses_df(spark, rows)).collect()}
    assert set(piv) == {10, 11}
    assert piv[10].read_at == naive(at(9)) and piv[10].is_deleted_status == 1
    assert piv[11].sent_at is None and piv[11].is_deleted_status == 0


def test_seconds_to_read_counts_boundaries_and_histogram_is_exact(spark):
    sent = dt.datetime(2024, 2, 1, 0, 0, 0, 900000, tzinfo=dt.timezone.utc)
    read = dt.datetime(2024, 2, 1, 0, 0, 1, 100000, tzinfo=dt.timezone.utc)
    m = messages_df(spark, [message(1, uid(1)), message(2, uid(2))])
    s = statuses_df(spark, [status(1, 1, "sent", 0), status(2, 1, "read", 0)])
    s = s.withColumn("timestamp", __import__("pyspark.sql.functions", fromlist=["F"]).when(s.status == "sent", sent).otherwise(read))
    life = lifecycle.message_status_history(m, s)
    rows = {r.original_id: r for r in life.collect()}
    assert rows[1].seconds_to_read == 1
    assert rows[2].seconds_to_read is None and rows[2].has_delete_log == 0
    hist = reports.time_to_read_histogram(life, bin_seconds=0.1).collect()
    assert [(h.bin, h.messages) for h in hist] == [(2, 1)]


def test_orphan_statuses_vanish_and_one_row_per_id(spark):
    m = messages_df(spark, [message(1, uid(1)), message(1, uid(2), inserted=3)])
    s = statuses_df(spark, [status(1, 99, "sent", 0)])
    life = lifecycle.message_status_history(m, s).collect()
    assert [r.original_id for r in life] == [1]
    assert life[0].uuid == uid(2)


def test_read_fraction_empty_is_null(spark):
    m = messages_df(spark, [message(1, uid(1), direction="inbound")])
    life = lifecycle.message_status_history(m, statuses_df(spark, []))
    row = reports.read_fraction(life).first()
    assert row.eligible_count == 0 and row.read_fraction is None and row.read_fraction_text is None


def test_read_fraction_text(spark):
    rows = [message(i, uid(i)) for i in range(1, 6)]
    s = [status(i, i, "read", 1) for i in range(1, 4)]
    life = lifecycle.message_status_history(messages_df(spark, rows), statuses_df(spark, s))
    assert reports.read_fraction(life).first().read_fraction_text == "60.00%"


@pytest.mark.parametrize("partitions", [1, 3, 50])
def test_status_numbering_with_hot_uuids(spark, partitions):
    rows = [status(i, 1, "sent", i % 5, message_uuid=uid(1).upper()) for i in range(1, 300)]
    rows += [status(1000 + i, 2, "read", -i, message_uuid=None) for i in range(200)]
    rows += [status(2000 + i, 3, "read", i, message_uuid=uid(i % 40)) for i in range(100)]
    rows += rows[:2]
    groups: dict = {}
    for r in rows:
        id, _, time, _, message_uuid = r[:5]
        groups.setdefault(message_uuid and message_uuid.lower(), []).append((time, id))
    want = sorted((id, n) for group in groups.values() for n, (_, id) in enumerate(sorted(group), 1))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = lifecycle.stage_statuses(statuses_df(spark, rows).repartition(5)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert sorted((r.status_id, r.status_sequence) for r in got) == want
