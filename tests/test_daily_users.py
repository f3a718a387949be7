"""Weekly users kept up to date day by day. The messages are those of the test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from msgflow.operators.daily_users import take_in_days, weekly_users
from msgflow.operators.reports import weekly_user_trends
from msgflow.plans.common import lifecycle
from msgflow.sources.versioned import VersionedTable


def test_days_add_up_to_distinct_counts(spark, small_dir, scratch):
    # Weeks in which nobody has an address are left out here.
    rows = lifecycle(spark, small_dir).where("masked_sender IS NOT NULL OR masked_addressees IS NOT NULL")
    store = VersionedTable(spark, f"{scratch}/users")
    day = F.to_date("message_created_at")
    counts = lambda part: sorted(map(tuple, weekly_user_trends(part).collect()))
    early, late = rows.where(day < "2024-02-14"), rows.where(day >= "2024-02-14")
    take_in_days(store, early)
    assert sorted(map(tuple, weekly_users(store).collect())) == counts(early)
    take_in_days(store, late)
    assert sorted(map(tuple, weekly_users(store).collect())) == counts(rows)

    # A corrected day replaces what was known of it, and only that.
    corrected = rows.where(day == "2024-02-20").limit(1)
    before = store.current_path()
    take_in_days(store, corrected)
    assert sorted(map(tuple, weekly_users(store).collect())) == counts(rows.where(day != "2024-02-20").union(corrected))
    listed = [{tuple(r) for r in spark.read.parquet(f"{p}/days").collect()} for p in (before, store.current_path())]
    assert len(listed[1] - listed[0]) == 1
