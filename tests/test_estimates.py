"""Sketch estimates against exact counts on the given tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from msgflow.operators import approx, reports
from msgflow.plans.common import lifecycle, table


def _close(est, exact):
    if exact < 100:
        return est == exact
    return abs(est - exact) <= 0.05 * exact


def test_weekly_users(spark, data_root):
    life = lifecycle(spark, f"{data_root}/sf0.01")
    exact = {r.week: r for r in reports.weekly_user_trends(life).collect()}
    est = {r.week: r for r in approx.approx_weekly_users(life).collect()}
    assert exact.keys() == est.keys()
    for w, r in exact.items():
        assert _close(est[w].active_users_est, r.active_users)
        assert abs(est[w].total_users_est - r.total_users) <= 0.05 * r.total_users or est[w].total_users_est == r.total_users


def test_contacts_per_number(spark, data_root):
    d = f"{data_root}/sf0.01"
    s, m = table(spark, d, "statuses"), table(spark, d, "messages")
    exact = (
        s.filter((F.col("status") == "sent") & F.col("message_id").isNotNull())
        .join(m.select(F.col("id").alias("message_id"), "masked_addressees"), "message_id")
        .groupBy("number_id")
        .agg(F.count_distinct("masked_addressees").alias("n"))
    )
    exact = {r.number_id: r.n for r in exact.collect()}
    est = {r.number_id: r.contacts_est for r in approx.approx_distinct_contacts_per_number(s, m).collect()}
    assert exact.keys() == est.keys()
    assert all(_close(est[k], v) for k, v in exact.items())


def test_quantiles_rank_within_one_percent(spark, data_root):
    life = lifecycle(spark, f"{data_root}/sf0.01")
    est = {r.week: r for r in approx.approx_time_to_read_quantiles(life).collect()}
    rows = life.filter(
        (F.col("direction") == "outbound") & F.col("failed_at").isNull() & F.col("sent_at").isNotNull()
        & F.col("read_at").isNotNull() & F.col("message_created_at").isNotNull()
    ).select(
        F.to_date(F.date_trunc("week", "message_created_at")).alias("week"),
        ((F.unix_micros("read_at") - F.unix_micros("sent_at")) / 1e6).alias("d"),
    ).collect()
    by_week = {}
    for r in rows:
        by_week.setdefault(r.week, []).append(r.d)
    for w, ds in by_week.items():
        ds.sort()
        n = len(ds)
        assert est[w].messages == n
        for q, v in ((0.5, est[w].p50_seconds), (0.9, est[w].p90_seconds)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(ds) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
