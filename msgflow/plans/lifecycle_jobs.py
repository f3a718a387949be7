"""Jobs that build and publish the message lifecycle table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from msgflow.operators import lifecycle as lc
from msgflow.operators.gates import RowTest, count_failures
from msgflow.plans.common import lifecycle, lifecycle_plan, table
from msgflow.session import run_path
from msgflow.sources.versioned import VersionedTable


def build_message_lifecycle(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild the lifecycle table from the latest versions and statuses, then
    publish an unchanged copy as ``dim_messages``; returns the published table.

    Each write is a new version that replaces the previous one for readers.
    """
    root = warehouse or run_path(spark, "warehouse")
    history = VersionedTable(spark, f"{root}/int_messages_with_status_history")
    history.write(lifecycle_plan(spark, data_dir))
    published = VersionedTable(spark, f"{root}/dim_messages")
    published.write(history.read())
    return published.read()


def stage_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return lc.stage_statuses(table(spark, data_dir, "statuses"))


def latest_message_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return lc.latest_message_version(table(spark, data_dir, "messages"))


def status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return lc.status_pivot(table(spark, data_dir, "statuses"))


def stage_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw message rows (every version) with staged column names."""
    return lc.stage_messages(table(spark, data_dir, "messages"))


def message_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lifecycle join as a plan, without writing it."""
    return lifecycle_plan(spark, data_dir)


def message_status_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message with its complete status history as one ordered list."""
    return lc.message_status_timeline(lifecycle(spark, data_dir), table(spark, data_dir, "statuses"))


# The tests that each table must pass before it is published.
BUILD_TESTS = {
    "messages": [
        RowTest("messages_id", "id IS NULL"),
        RowTest("messages_direction", "direction IS NULL", where="NOT is_deleted", error_above=1000),
    ],
    "statuses": [
        RowTest("statuses_message", "message_id IS NULL", where="status = 'sent'", warn_above=10, error_above=1000)
    ],
    "lifecycle": [
        RowTest(
            "lifecycle_addressee",
            "masked_addressees IS NULL OR masked_addressees = ''",
            where="direction = 'outbound'",
            error_above=100,
        )
    ],
    "dim_messages": [RowTest("dim_messages_sent", "sent_at IS NULL", where="read_at IS NOT NULL", error_above=10_000)],
}


def tested_build(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, tests: dict[str, list[RowTest]] = BUILD_TESTS
) -> DataFrame:
    """Build the message tables, testing each before it is published.

    A table with an error keeps its previous version for readers, and nothing
    is built from it. The failing rows of each test are written to
    ``failing_rows/<test>`` in the warehouse folder. Returns one row per test.
    """
    root = warehouse or run_path(spark, "tested")
    steps = {
        "messages": lambda: table(spark, data_dir, "messages"),
        "statuses": lambda: table(spark, data_dir, "statuses"),
        "lifecycle": lambda: lc.message_status_history(built["messages"], built["statuses"]),
        "dim_messages": lambda: built["lifecycle"],
    }
    sources = {"lifecycle": ("messages", "statuses"), "dim_messages": ("lifecycle",)}
    built: dict[str, DataFrame] = {}
    report = []
    for name, build in steps.items():
        if any(source not in built for source in sources.get(name, ())):
            report += [(t.name, name, None, "skipped", False) for t in tests[name]]
            continue
        store = VersionedTable(spark, f"{root}/{name}")
        path = store.stage(build())
        rows = spark.read.parquet(path)
        failures = count_failures(rows, tests[name])
        for test in tests[name]:
            VersionedTable(spark, f"{root}/failing_rows/{test.name}").write(test.failing_rows(rows))
        outcomes = {t.name: t.outcome(failures[t.name]) for t in tests[name]}
        if good := "error" not in outcomes.values():
            store.publish(path)
            built[name] = rows
        report += [(test, name, failures[test], outcome, good) for test, outcome in outcomes.items()]
    return spark.createDataFrame(
        report, "test_name string, table_name string, failures bigint, outcome string, published boolean"
    )
