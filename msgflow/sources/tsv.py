"""Headed tab-separated snapshots that read back unchanged.

Writing quotes any field holding a tab, quote or line break (quotes doubled),
keeps leading and trailing spaces, writes NULL as an empty field and '' as
``""``, and prints timestamps to the microsecond with their UTC offset.
Reading uses a NULL marker that never occurs, so an empty field is NULL while
``""`` stays ''; ``multiLine`` lets quoted fields span lines. A multi-line file
cannot be split, so every task writes its own file and reads stay parallel.

A snapshot lives in ``<base>/<prefix>_<YYYYMMDD>`` as a versioned folder: a
rerun on the same day writes a new version that replaces the old for readers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from msgflow.sources.versioned import VersionedTable

_COMMON = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}
WRITE_OPTIONS = {**_COMMON, "nullValue": "", "emptyValue": '""'}
# A NULL marker that cannot occur in the data keeps "" apart from an empty field.
READ_OPTIONS = {**_COMMON, "nullValue": "\u0000", "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"}


def snapshot_name(prefix: str, day: dt.date | str) -> str:
    stamp = day if isinstance(day, str) else day.strftime("%Y%m%d")
    if len(stamp) != 8 or not stamp.isdigit():
        raise ValueError(f"snapshot day must be YYYYMMDD, got {stamp!r}")
    return f"{prefix}_{stamp}"


def _table(spark: SparkSession, base: str, prefix: str, day) -> VersionedTable:
    return VersionedTable(spark, f"{base.rstrip('/')}/{snapshot_name(prefix, day)}", fmt="csv")


def write_snapshot(df: DataFrame, base: str, prefix: str, day) -> tuple[str, int]:
    """Write ``df`` as the day's snapshot; returns (path, rows read back)."""
    spark = df.sparkSession
    table = _table(spark, base, prefix, day)
    table.options = WRITE_OPTIONS
    path = table.write(df)
    count = read_snapshot(spark, base, prefix, day, df.schema).count()
    return path, count


def read_snapshot(spark: SparkSession, base: str, prefix: str, day, schema: StructType) -> DataFrame:
    """The current version of a day's snapshot, bound to ``schema`` by position."""
    table = _table(spark, base, prefix, day)
    path = table.current_path()
    if path is None:
        raise FileNotFoundError(f"no snapshot {snapshot_name(prefix, day)} under {base}")
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
