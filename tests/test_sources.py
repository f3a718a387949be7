"""Landed-export parsing, TSV snapshots, CSV ingest and versioned sinks."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from helpers import message, messages_df, uid
from msgflow.schemas import MESSAGES_SCHEMA, STATUSES_SCHEMA
from msgflow.sources import exports, landing, tsv
from msgflow.sources.versioned import AppendOnlyTable, VersionedTable

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("fields", T.ArrayType(T.StringType())),
    ]
)
NOW = dt.datetime(2024, 3, 31, 2, tzinfo=dt.timezone.utc)
HEADER = [f.name for f in STATUSES_SCHEMA.fields]


def status_line(id="1", status="sent", ts="2024-03-30 14:05:06.123456+00", uuid=None, muuid="NA", mid="5", num="7", ins="2024-03-30T14:05:06.123Z", upd="03/30/2024 2:05:06 PM"):
    return [id, status, ts, uuid or uid(int(id) if id.isdigit() else 9), muuid, mid, num, ins, upd]


def lines_df(spark, files):
    rows = []
    for name, lines in files.items():
        rows.append((name, NOW, 0, HEADER))
        for n, cells in enumerate(lines, start=1):
            rows.append((name, NOW, n, cells))
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_newest_day_tokens_formats_and_quarantine(spark):
    # Made-up export lines covering every accepted form and several bad cells.
    files = {
        "whatsapp_statuses_20240330-000.tsv": [status_line(id="100")],
        "whatsapp_statuses_20240331-000.tsv": [
            status_line(id="1", uuid=uid(1).upper()),
            status_line(id="2", ts="2024-03-30 14:05:06"),
            ["", "NA", "null", "None", "nan", "#N/A", "n/a", "<NA>", "N/A"],
            status_line(id="x3"),
            status_line(id="4", ts="30/03/2024 14:05"),
            status_line(id="5", muuid="not-a-uuid"),
        ],
        "whatsapp_statuses_20240331-001.tsv": [status_line(id="6", status="NULL"), status_line(id="7")[:8]],
    }
    good, bad, day = exports.parse_statuses(lines_df(spark, files))
    assert day == "20240331"
    rows = {r.id: r for r in good.collect()}
    assert sorted(rows) == [1, 2, 6]
    assert rows[1].uuid == uid(1)
    assert rows[1].timestamp == dt.datetime(2024, 3, 30, 14, 5, 6, 123456)
    assert rows[1].inserted_at == dt.datetime(2024, 3, 30, 14, 5, 6, 123000)
    assert rows[1].updated_at == dt.datetime(2024, 3, 30, 14, 5, 6)
    assert rows[1].message_uuid is None and rows[6].status is None
    reasons = {(r.line_no, r.reason) for r in bad.collect()}
    assert reasons == {(4, "bad id"), (5, "bad timestamp"), (6, "bad message_uuid"), (2, "expected 9 cells")}


def test_no_snapshot_fails(spark):
    with pytest.raises(FileNotFoundError):
        exports.parse_messages(lines_df(spark, {"other_20240101-000.tsv": [["a"]]}))


def test_message_booleans(spark):
    def line(i, flag):
        cells = [str(i)] + ["x"] * 17
        cells[8] = cells[12] = cells[16] = cells[17] = "2024-03-30 14:05:06"
        cells[10], cells[15] = flag, uid(i)
        return cells

    files = {"whatsapp_messages_20240331-000.tsv": [line(1, "TRUE"), line(2, "f"), line(3, "False"), line(4, "yes")]}
    good, bad, _ = exports.parse_messages(lines_df(spark, files))
    assert {r.id: r.is_deleted for r in good.collect()} == {1: True, 2: False, 3: False}
    assert [r.reason for r in bad.collect()] == ["bad is_deleted"]


def test_tsv_round_trip_keeps_every_byte(spark, scratch):
    # Made-up cell texts that a naive CSV writer or reader would change.
    texts = [None, "", "  pad  ", "tab\there", 'q"uote', "new\nline", "cr\rret", "back\\slash", "NA", "😀 ह", '""']
    rows = [message(i + 1, uid(i + 1), content=t, rendered_content=t, inserted=i + 0.000001) for i, t in enumerate(texts)]
    df = messages_df(spark, rows)
    path, count = tsv.write_snapshot(df, scratch, "whatsapp_messages", "20240401")
    assert count == len(rows) and "whatsapp_messages_20240401" in path
    back = tsv.read_snapshot(spark, scratch, "whatsapp_messages", "20240401", MESSAGES_SCHEMA)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    tsv.write_snapshot(df.limit(2), scratch, "whatsapp_messages", "20240401")
    assert tsv.read_snapshot(spark, scratch, "whatsapp_messages", "20240401", MESSAGES_SCHEMA).count() == 2
    with open(next(p for p in _files(path) if p.endswith(".csv"))) as fh:
        assert fh.readline().rstrip("\n").split("\t")[:3] == ["id", "message_type", "masked_addressees"]


def _files(root):
    for base, _, names in os.walk(root):
        for n in names:
            yield os.path.join(base, n)


def test_headed_csv_ingest_and_latest_file(spark, scratch):
    # Made-up landed sheet: an NA text is lost, an all-empty row is dropped.
    with open(f"{scratch}/sheet_1.csv", "w") as fh:
        fh.write('a,b\nNA,x\n,\n"multi\nline",null\n')
    df = landing.read_headed_csv(spark, f"{scratch}/sheet_1.csv")
    assert sorted((r.a or "", r.b or "") for r in df.collect()) == [("", "x"), ("multi\nline", "")]
    with open(f"{scratch}/sheet_2.csv", "w") as fh:
        fh.write("a,b\n1,2\n")
    os.utime(f"{scratch}/sheet_1.csv", (1, 1))
    assert landing.latest_file(spark, scratch, "sheet_").endswith("sheet_2.csv")
    with pytest.raises(FileNotFoundError):
        landing.latest_file(spark, scratch, "missing_")


def test_versioned_and_append_only(spark, scratch):
    t = VersionedTable(spark, f"{scratch}/t")
    assert t.read() is None
    t.write(spark.range(3))
    t.write(spark.range(5), key="zzzz")
    assert t.read().count() == 5 and t.has_version("zzzz")
    a = AppendOnlyTable(spark, f"{scratch}/a")
    assert a.append(spark.range(2), "b1") and not a.append(spark.range(2), "b1")
    a.append(spark.range(3), "b2")
    assert a.read(T.StructType([T.StructField("id", T.LongType())])).count() == 5


def test_load_snapshot_writes_typed_quarantine_and_tsv(spark, scratch):
    from msgflow.plans import load_jobs

    files = {
        "whatsapp_statuses_20240331-000.tsv": [status_line(id="1"), status_line(id="bad"), status_line(id="3")],
    }
    rows, quarantine, day = load_jobs.load_snapshot(
        spark, lines_df(spark, files), exports.STATUSES_PREFIX, STATUSES_SCHEMA, exports.checked_statuses, scratch
    )
    assert day == "20240331"
    assert sorted(r.id for r in rows.collect()) == [1, 3]
    assert [(r.file_name, r.line_no, r.reason) for r in quarantine.collect()] == [
        ("whatsapp_statuses_20240331-000.tsv", 2, "bad id")
    ]
    back = tsv.read_snapshot(spark, f"{scratch}/snapshots", exports.STATUSES_PREFIX, day, STATUSES_SCHEMA)
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0


def test_scan_reads_what_the_snapshot_writer_wrote(spark, scratch):
    rows = [(1, "a\tb"), (2, None), (3, "")]
    df = spark.createDataFrame(rows, "id long, content string")
    tsv.write_snapshot(df.limit(1), scratch, "whatsapp_messages", "20240102")
    tsv.write_snapshot(df, scratch, "whatsapp_messages", "20240103")
    tsv.write_snapshot(df.limit(2), scratch, "whatsapp_messages", "20240101")
    got = landing.scan_latest_snapshot(spark, scratch, "whatsapp_messages", df.schema).collect()
    assert sorted(r.id for r in got) == [1, 2, 3]
    with pytest.raises(FileNotFoundError):
        landing.scan_latest_snapshot(spark, scratch, "whatsapp_statuses", df.schema)
