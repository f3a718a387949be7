"""The history of messages, tables published after tests, and status timelines."""

from __future__ import annotations

import pytest
from helpers import at, message, messages_df, status, statuses_df, uid

from msgflow.operators.gates import RowTest
from msgflow.operators.lifecycle import latest_message_version, message_status_history, message_status_timeline
from msgflow.plans import lifecycle_jobs, load_jobs
from msgflow.schemas import MESSAGES_SCHEMA
from msgflow.sources import exports
from msgflow.sources.tables import read_table
from msgflow.sources.versioned import VersionedTable


def _expected_history(lines, scratch):
    """States followed day by day in plain Python."""
    messages = lines.where("file_name LIKE 'whatsapp_messages_%'")
    exports.check_cells(messages, MESSAGES_SCHEMA, {"uuid"}, {"uuid"}).write.parquet(f"{scratch}/checked")
    rows = lines.sparkSession.read.parquet(f"{scratch}/checked").where("reason = '' AND id IS NOT NULL")
    days = sorted({r[0].split("_")[2][:8] for r in messages.select("file_name").distinct().collect()})
    open_, done = {}, []
    for day in days:
        latest = latest_message_version(rows.where(rows.file_name.contains(day))).collect()
        today = {r["message_id"]: tuple(r) for r in latest}
        for key in [k for k in open_ if today.get(k) != open_[k][0]]:
            done.append((key, open_.pop(key)[1], day))
        for key, values in today.items():
            open_.setdefault(key, (values, day))
    return sorted([*done, *((key, v[1], None) for key, v in open_.items())], key=str)


def _periods(history):
    day = lambda d: d and d.strftime("%Y%m%d")
    return sorted([(r["id"], day(r["valid_from"]), day(r["valid_to"])) for r in history.collect()], key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_equals_states_followed_day_by_day(spark, data_root, scratch, folder):
    data_dir = f"{data_root}/{folder}"
    found = _periods(load_jobs.message_history(spark, data_dir))
    assert found == _expected_history(read_table(spark, data_dir, "landing_lines"), scratch)


@pytest.fixture(scope="module")
def once(spark, small_dir):
    return load_jobs.message_history(spark, small_dir)


@pytest.mark.parametrize("first", ["file_name < 'whatsapp_messages_20240318'", "file_name NOT LIKE '%0317%'", "file_name NOT LIKE '%-001.tsv'"])
def test_days_that_land_later_extend_the_history(spark, small_dir, once, scratch, first):
    lines = read_table(spark, small_dir, "landing_lines")
    lines.where(first).write.parquet(f"{scratch}/early/landing_lines.parquet")
    load_jobs.message_history(spark, f"{scratch}/early", f"{scratch}/history")
    extended = load_jobs.message_history(spark, small_dir, f"{scratch}/history")
    assert extended.exceptAll(once).count() == once.exceptAll(extended).count() == 0
    before = VersionedTable(spark, f"{scratch}/history").current_path()
    load_jobs.message_history(spark, small_dir, f"{scratch}/history")
    assert VersionedTable(spark, f"{scratch}/history").current_path() == before


def test_newest_day_is_read_from_files_with_and_without_a_part_number(spark, small_dir):
    lines = read_table(spark, small_dir, "landing_lines").where("file_name LIKE '%messages_20240317%'")
    both = sum(exports.parse_messages(lines.where(part))[0].count() for part in ["file_name LIKE '%-001.tsv'", "file_name NOT LIKE '%-001.tsv'"])
    assert exports.parse_messages(lines)[0].count() == both > 0


def test_table_with_an_error_keeps_its_previous_version(spark, scratch):
    good = [message(1, uid(1)), message(2, uid(2))]
    for name, rows in {"good": good, "bad": [*good, message(3, uid(3), addressee="")]}.items():
        messages_df(spark, rows).write.parquet(f"{scratch}/{name}/messages.parquet")
        statuses_df(spark, [status(1, 1, "sent", 5)]).write.parquet(f"{scratch}/{name}/statuses.parquet")
    tests = {**lifecycle_jobs.BUILD_TESTS, "lifecycle": [RowTest("lifecycle_addressee", "masked_addressees = ''")]}
    run = lambda name: {
        r["test_name"]: (r["failures"], r["outcome"], r["published"])
        for r in lifecycle_jobs.tested_build(spark, f"{scratch}/{name}", f"{scratch}/tables", tests).collect()
    }
    assert set(run("good").values()) == {(0, "pass", True)}
    second = run("bad")
    assert second["messages_id"] == (0, "pass", True)
    assert second["lifecycle_addressee"] == (1, "error", False)
    assert second["dim_messages_sent"] == (None, "skipped", False)
    rows = lambda name: VersionedTable(spark, f"{scratch}/tables/{name}").read()
    assert (rows("messages").count(), rows("lifecycle").count(), rows("dim_messages").count()) == (3, 2, 2)
    assert [r["original_id"] for r in rows("failing_rows/lifecycle_addressee").collect()] == [3]


def test_timeline_keeps_repeats_in_order_and_drops_copies(spark):
    messages = messages_df(spark, [message(1, uid(1)), message(2, uid(2))])
    events = [status(4, 1, "read", 30), status(2, 1, "sent", 10), status(3, 1, "read", 20), status(5, 1, None, 40), status(6, 9, "sent", 1)]
    statuses = statuses_df(spark, [*events, events[0]])
    rows = message_status_timeline(message_status_history(messages, statuses), statuses).orderBy("original_id").collect()
    assert [e["status"] for e in rows[0]["history"]] == ["sent", "read", "read"]
    assert rows[0]["history"][2]["status_at"].timestamp() == at(30).timestamp()
    assert rows[0]["last_status"] == "read"
    assert (rows[1]["history"], rows[1]["last_status"]) == ([], None)
