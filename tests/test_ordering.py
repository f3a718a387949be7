"""Whole-table numbering, neighbours and sessions without one-task windows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from msgflow.operators import ordering


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_row_number_matches_sorted_order(spark, parts):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 20) if rnd.random() > 0.1 else None, i) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, i int")
    order = [F.col("k").asc_nulls_last(), F.col("i").asc()]
    got = [(r.k, r.i) for r in ordering.global_row_number(df, order, "rn", num_partitions=parts).orderBy("rn").collect()]
    expected = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    assert got == expected


@pytest.mark.parametrize("direction", ["previous", "next"])
def test_neighbours_cross_partitions(spark, direction):
    df = spark.range(0, 300).select((F.col("id") * 3).alias("v")).repartition(5)
    out = ordering.with_neighbours(df, [F.col("v").asc()], ["v"], prefix="n_", direction=direction, num_partitions=6)
    rows = {r.v: r.n_v for r in out.collect()}
    for v, n in rows.items():
        want = v - 3 if direction == "previous" else v + 3
        assert n == (want if 0 <= want < 900 else None)


def _sessions_by_hand(events, gap):
    out = []
    by_key = {}
    for k, t in events:
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts.sort()
        start = last = ts[0]
        n = 1
        for t in ts[1:]:
            if (t - last).total_seconds() >= gap:
                out.append((k, start, last, n))
                start, n = t, 0
            last = t
            n += 1
        out.append((k, start, last, n))
    return sorted(out)


def test_feed_numbering_has_no_single_partition_window(spark):
    df = spark.range(100).select(F.col("id").alias("x"))
    plan = ordering.global_row_number(df, [F.col("x").asc()], "rn")._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]
    truth = df.withColumn("t", F.row_number().over(Window.orderBy("x")))
    assert ordering.global_row_number(df, [F.col("x").asc()], "rn").join(truth, "x").filter("rn != t").count() == 0
