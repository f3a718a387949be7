"""Erasing contacts whose consent has ended. Contacts and messages are made up for the tests."""

from __future__ import annotations

import pytest
from helpers import at, message, messages_df, status, statuses_df, uid

from msgflow.operators import erasure
from msgflow.plans import privacy_jobs
from msgflow.schemas import AUDIT_LOG_SCHEMA
from msgflow.sources.versioned import VersionedTable

TABLES = {
    "contacts": ([(1, "c:1"), (2, "c:2"), (3, "c:3"), (4, "c:1"), (5, "c:5"), (6, "c:5")], "contact_id long, masked_addr string"),
    # c:1 ended; c:2 is open; c:3 never gave consent; one of c:5's two registrations lasts.
    "consent_windows": (
        [(1, 1, at(0)), (2, 4, at(9)), (3, 2, None), (4, 2, at(0)), (5, 5, at(0)), (6, 6, at(9e8)), (7, 99, at(0))],
        "window_id long, contact_id long, valid_to timestamp",
    ),
    "message_links": ([(1, 10), (2, 20), (3, 10)], "link_id long, message_id long"),
}


@pytest.fixture()
def data_dir(spark, scratch):
    messages = [
        message(10, uid(10).upper(), addressee="c:2"),
        message(10, uid(10), addressee="c:1"),  # one version names c:1, so all go
        message(20, uid(20), addressee="c:2"),
        message(30, uid(30), addressee=None, masked_author="c:1"),
        message(40, uid(40), addressee=None, sender=None),
    ]
    statuses = [status(1, 10, "sent", 1), status(2, None, "sent", 1, message_uuid=uid(30).upper()), status(3, 20, "sent", 1), status(4, None, None, 1)]
    log = [("a", at(0), uid(10).upper(), "x", "y", "z"), ("a", at(0), uid(30), "x", "y", "z"), ("b", at(0), None, "x", "y", "z")]
    for name, (rows, schema) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/data/{name}.parquet")
    messages_df(spark, messages).write.parquet(f"{scratch}/data/messages.parquet")
    statuses_df(spark, statuses).write.parquet(f"{scratch}/data/statuses.parquet")
    spark.createDataFrame(log, AUDIT_LOG_SCHEMA).write.parquet(f"{scratch}/data/audit_log.parquet")
    return f"{scratch}/data"


def test_everything_about_ended_consent_goes(spark, data_dir, scratch):
    got = {tuple(r) for r in privacy_jobs.erase_expired_consent(spark, data_dir, f"{scratch}/store").collect()}
    assert got == {
        *[("contacts", i, 1) for i in "14"],
        *[("consent_windows", i, 1) for i in "12"],
        ("messages", "10", 2),
        ("messages", "30", 1),
        *[("message_links", i, 1) for i in "13"],
        *[("statuses", i, 1) for i in "12"],
        ("audit_log", "a", 2),
    }
    store = VersionedTable(spark, f"{scratch}/store")
    assert {r.id for r in store.read(part="messages").collect()} == {20, 40}
    assert {r.contact_id for r in store.read(part="contacts").collect()} == {2, 3, 5, 6}
    assert privacy_jobs.erase_expired_consent(spark, data_dir, f"{scratch}/store").isEmpty()
    assert store.read(part="statuses").count() == 2


def test_readers_keep_the_old_tables_if_traces_are_left(spark, data_dir, scratch, monkeypatch):
    monkeypatch.setattr(erasure, "ADDRESS_COLUMNS", ("masked_from_addr",))
    monkeypatch.setattr(privacy_jobs, "remaining_traces", lambda kept, erased: 1)
    with pytest.raises(RuntimeError):
        privacy_jobs.erase_expired_consent(spark, data_dir, f"{scratch}/store")
    assert VersionedTable(spark, f"{scratch}/store").current_path() is None
