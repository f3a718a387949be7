"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "messages",
    "statuses",
    "export_lines",
    "landing_lines",
    "audit_log",
    "contacts",
    "facilities",
    "consent_windows",
    "message_links",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder laid out as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "messages")


def statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "statuses")
