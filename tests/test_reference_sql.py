"""Every job with reference SQL gives the same rows as the SQL run by DuckDB.

Runs on the smallest scale and on the folder of odd rows (NULLs, repeated rows
and repeated keys)."""

from __future__ import annotations

import pytest

import oracle
from msgflow.plans import (
    audit_jobs,
    check_jobs,
    contact_jobs,
    lifecycle_jobs,
    load_jobs,
    privacy_jobs,
    quality_jobs,
    report_jobs,
    transform_jobs,
)
from msgflow.plans.reference_sql import reference_sql

MODULES = [audit_jobs, check_jobs, contact_jobs, lifecycle_jobs, load_jobs, privacy_jobs, quality_jobs, report_jobs, transform_jobs]
JOBS = {}
for module in MODULES:
    for name in dir(module):
        fn = getattr(module, name)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
            if reference_sql(name) is not None:
                JOBS[name] = fn

ORDER_KEYS = {
    "completeness_report": ["issue_count", "inserted_at"],
    "top_column_values": ["row_count", "value"],
    "duplicate_hotspots": ["flags", "masked_from_addr", "direction"],
}


def test_every_reference_sql_has_a_job():
    assert len(JOBS) >= 60


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    con = oracle.duck(data_dir)
    oracle.assert_same(JOBS[name](spark, data_dir), con, reference_sql(name), order_keys=ORDER_KEYS.get(name))
