"""Streaming jobs: files land in several batches with a restart in between;
the final tables must equal the batch jobs over all rows."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import tempfile

from pyspark.sql import functions as F
from msgflow.operators import lifecycle
from msgflow.schemas import LIFECYCLE_COLUMNS
from msgflow.streaming import lifecycle_upsert, snapshot_refresh

RUN = dt.datetime(2024, 4, 1, 6, tzinfo=dt.timezone.utc)


def land(df, folder, name):
    """Write ``df`` as one Parquet file named ``name`` in ``folder``."""
    tmp = tempfile.mkdtemp(prefix="msgflow-land-")
    df.coalesce(1).write.parquet(f"{tmp}/out")
    part = glob.glob(f"{tmp}/out/part-*.parquet")[0]
    shutil.copy(part, f"{folder}/{name}.parquet")


def split(df, parts, key="id"):
    return [df.filter(F.pmod(F.col(key), F.lit(parts)) == i) for i in range(parts)]


def same(a, b, cols=None):
    cols = cols or a.columns
    a, b = a.select(*cols), b.select(*cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_lifecycle_upsert_status_before_message(spark, small_dir, scratch):
    ms, ss = f"{scratch}/m", f"{scratch}/s"
    os.makedirs(ms)
    os.makedirs(ss)
    messages = spark.read.parquet(f"{small_dir}/messages.parquet")
    statuses = spark.read.parquet(f"{small_dir}/statuses.parquet")
    m1, m2 = split(messages, 2)
    land(statuses, ss, "all")
    land(m1, ms, "one")
    lifecycle_upsert.run(spark, ms, ss, f"{scratch}/out", max_files_per_trigger=1)
    land(m2, ms, "two")
    out = lifecycle_upsert.run(spark, ms, ss, f"{scratch}/out", max_files_per_trigger=1)
    assert same(out, lifecycle.message_status_history(messages, statuses), LIFECYCLE_COLUMNS)


def test_snapshot_refresh_takes_late_parts_of_a_day(spark, small_dir, scratch):
    lines = spark.read.parquet(f"{small_dir}/export_lines.parquet")
    day = F.regexp_extract("file_name", r"_([0-9]{8})-", 1)
    newest = lines.filter(day == lines.agg(F.max(day)).first()[0])
    early = (F.col("line_no") == 0) | (F.col("line_no") % 2 == 1)
    for name, parts in {"whole": [newest], "parts": [newest.filter(early), newest.filter(~early)]}.items():
        os.makedirs(f"{scratch}/{name}/src")
        for number, part in enumerate(parts):
            land(part, f"{scratch}/{name}/src", str(number))
            snapshot_refresh.run(spark, f"{scratch}/{name}/src", f"{scratch}/{name}/out", None)
    tables = [snapshot_refresh.lifecycle_table(spark, f"{scratch}/{name}/out") for name in ("whole", "parts")]
    assert tables[0].count() > 0 and same(*tables, LIFECYCLE_COLUMNS)
