"""Landed export files: headed CSV ingest and the newest-file scan."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from msgflow.sources import fs
from msgflow.sources.quoted import read_quoted
from msgflow.sources.versioned import VersionedTable

# Cell texts read as missing when a spreadsheet export is ingested with
# default missing-value handling (so a message reading "NA" is lost).
SPREADSHEET_NA_VALUES = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]


# Quotes in cells are doubled, and no cell text means NULL by itself.
_CELLS = {"quote": '"', "escape": '"', "nullValue": "\u0000", "emptyValue": ""}


def read_headed_csv(spark: SparkSession, path: str, na_values: list[str] | None = None, sep: str = ",") -> DataFrame:
    """A headed CSV read as text columns; NA tokens become NULL and rows that
    are NULL in every column are dropped. Quoted fields may span lines."""
    tokens = SPREADSHEET_NA_VALUES if na_values is None else na_values
    options = {**_CELLS, "sep": sep}
    names = spark.read.options(**options, header="true", multiLine="true").csv(path).columns
    raw = read_quoted(spark, path, StructType([StructField(name, StringType()) for name in names]), options)
    cleaned = raw.select(
        *[F.when(F.col(f"`{c}`").isin(tokens), F.lit(None)).otherwise(F.col(f"`{c}`")).alias(c) for c in raw.columns]
    )
    return cleaned.dropna(how="all")


def latest_file(spark: SparkSession, directory: str, prefix: str) -> str:
    """The finished snapshot of the newest day in ``directory`` whose name starts with ``prefix``.

    The day is the YYYYMMDD in the name; of one day, or without any, the last
    modified counts. An entry is a file, a folder of part
    files that a finished write has marked, or a versioned snapshot, of which
    the current version is taken. Fails when there is none."""
    found = []
    for path, modified in fs.list_entries(spark, directory):
        name = path.rstrip("/").rsplit("/", 1)[-1]
        day = re.search(r"[0-9]{8}", name.removeprefix(prefix))
        if not name.startswith(prefix):
            continue
        inside = fs.list_names(spark, path)
        if "_versions" in inside:
            path = VersionedTable(spark, path).current_path()
        elif "_SUCCESS" not in inside and inside != [name]:
            continue
        if path:
            found.append((day[0] if day else "", modified, path))
    if not found:
        raise FileNotFoundError(f"no finished snapshot starting with {prefix!r} in {directory}")
    return max(found)[2]


def scan_latest_snapshot(
    spark: SparkSession, directory: str, prefix: str, schema: StructType, sep: str = "\t"
) -> DataFrame:
    """Read only the newest landed file of ``prefix``, bound by position to ``schema``."""
    path = latest_file(spark, directory, prefix)
    return read_quoted(spark, path, schema, {**_CELLS, "sep": sep, "mode": "FAILFAST"})
