"""Loading landed export files into typed tables.

Landed files arrive as text lines (``export_lines``: file name, modification
time, line number and the cells of the line). A snapshot is a full export of
one day, possibly split over several files, named
``<prefix>_YYYYMMDD.tsv``, with ``-NNN`` before the ending for further files. Loading takes every file of the newest day:

1. cells equal to a missing-value token become NULL; all-NULL lines are dropped;
2. cells bind by position to the export's columns and are typed by strict rules;
3. a line with any value breaking a rule is set aside with its file, line and
   reason, and never reaches the typed table.

The newest day is one scalar aggregate over the file names; both filters on the
file name reach the Parquet scan. Parsing is one wide projection per cell:
write its result (``checked_lines``) before building joins or windows on it,
so those plans start from a plain scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msgflow.schemas import MESSAGES_SCHEMA, STATUSES_SCHEMA

# Cell texts that mean "no value" in landed exports (compared exactly).
MISSING_TOKENS = ["", "NA", "N/A", "null", "NULL", "None", "nan", "#N/A", "n/a", "<NA>"]

MESSAGES_PREFIX = "whatsapp_messages"
STATUSES_PREFIX = "whatsapp_statuses"

# Patterns end in \z: in Java, $ also matches before a final line break.
_INT = r"^[+-]?[0-9]+\z"
_UUID = r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}\z"
# Accepted timestamp texts, all UTC.
_TS_SPACE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(\+00)?\z"
_TS_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?Z\z"
_TS_US = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} (AM|PM)\z"

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)


def parse_timestamp(cell: Column) -> Column:
    """A UTC timestamp from any accepted text form; NULL when the text fits none."""
    return (
        F.when(
            cell.rlike(_TS_SPACE),
            F.try_to_timestamp(F.regexp_replace(cell, r"\+00$", ""), F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]")),
        )
        .when(cell.rlike(_TS_ISO), F.try_to_timestamp(F.regexp_replace(cell, "Z$", ""), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSS]")))
        .when(cell.rlike(_TS_US), F.try_to_timestamp(cell, F.lit("MM/dd/yyyy h:mm:ss a")))
    )


def parse_integer(cell: Column) -> Column:
    """A decimal integer; NULL for other text or values outside the 64-bit range."""
    return F.when(cell.rlike(_INT), cell.try_cast("bigint"))


def parse_boolean(cell: Column) -> Column:
    low = F.lower(cell)
    return F.when(low.isin("true", "t"), F.lit(True)).when(low.isin("false", "f"), F.lit(False))


def parse_uuid(cell: Column) -> Column:
    return F.when(cell.rlike(_UUID), F.lower(cell))


def _typed(cell: Column, field: T.StructField, uuid_columns: set[str]) -> Column:
    if field.name in uuid_columns:
        return parse_uuid(cell)
    if isinstance(field.dataType, T.LongType):
        return parse_integer(cell)
    if isinstance(field.dataType, T.BooleanType):
        return parse_boolean(cell)
    if isinstance(field.dataType, T.TimestampType):
        return parse_timestamp(cell)
    return cell


def snapshot_day_of(prefix: str) -> Column:
    return F.regexp_extract(F.col("file_name"), rf"^{prefix}_([0-9]{{8}})(?:-[0-9]+)?\.tsv$", 1)


def latest_snapshot_day(lines: DataFrame, prefix: str) -> str:
    """The newest snapshot day (YYYYMMDD) among the files of ``prefix``; fails when there is none."""
    day = (
        lines.filter(F.col("file_name").startswith(f"{prefix}_"))
        .select(snapshot_day_of(prefix).alias("day"))
        .filter(F.col("day") != "")
        .agg(F.max("day"))
        .first()[0]
    )
    if not day:
        raise FileNotFoundError(f"no landed snapshot named {prefix}_YYYYMMDD.tsv or {prefix}_YYYYMMDD-NNN.tsv")
    return day


def checked_lines(
    lines: DataFrame,
    prefix: str,
    schema: T.StructType,
    uuid_columns: set[str],
    required_uuid: set[str] = frozenset(),
    day: str | None = None,
) -> tuple[DataFrame, str]:
    """(checked lines, day) of the newest (or given) snapshot day: every kept
    line with its typed values and ``reason`` ('' when every value is valid)."""
    day = day or latest_snapshot_day(lines, prefix)
    rows = lines.filter(F.col("file_name").startswith(f"{prefix}_{day}")).filter(snapshot_day_of(prefix) == day)
    return check_cells(rows, schema, uuid_columns, required_uuid), day


def check_cells(
    lines: DataFrame, schema: T.StructType, uuid_columns: set[str], required_uuid: set[str] = frozenset()
) -> DataFrame:
    """Type the cells of landed lines; ``reason`` names the values that break a rule."""
    rows = lines.filter(F.col("line_no") > 0)
    width = len(schema.fields)
    # One column per cell position, with missing-value tokens turned into NULL.
    # Cells are taken one by one (not by transforming the whole array) so the
    # optimizer never repeats an array-wide expression for every position.
    cells = []
    for i in range(width):
        raw = F.get(F.col("fields"), i)
        cells.append(F.when(raw.isin(MISSING_TOKENS), F.lit(None)).otherwise(raw).alias(f"_c{i}"))
    rows = rows.select("file_name", "line_no", F.size("fields").alias("_width"), *cells)
    rows = rows.filter(F.coalesce(*[F.col(f"_c{i}") for i in range(width)]).isNotNull() | (F.col("_width") > width))

    # Typed values in their own projection, then the rule checks over cells and
    # values: each expression is planned once instead of being repeated in
    # every place that reads it.
    rows = rows.select(
        "file_name",
        "line_no",
        "_width",
        *[F.col(f"_c{i}") for i in range(width)],
        *[_typed(F.col(f"_c{i}"), f, uuid_columns).cast(f.dataType).alias(f"_v{i}") for i, f in enumerate(schema.fields)],
    )
    problems = [F.when(F.col("_width") != width, F.lit(f"expected {width} cells"))]
    for i, field in enumerate(schema.fields):
        cell, value = F.col(f"_c{i}"), F.col(f"_v{i}")
        bad = cell.isNotNull() & value.isNull()
        if field.name in required_uuid:
            bad = bad | cell.isNull()
        problems.append(F.when(bad, F.lit(f"bad {field.name}")))
    reasons = F.array_join(F.array_compact(F.array(*problems)), "; ")
    return rows.select(
        "file_name", "line_no", reasons.alias("reason"), *[F.col(f"_v{i}").alias(f.name) for i, f in enumerate(schema.fields)]
    )


def split_checked(checked: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined lines) of checked lines (``reason`` '' = clean)."""
    good = checked.filter(F.col("reason") == "").select(*[f.name for f in schema.fields])
    bad = checked.filter(F.col("reason") != "").select("file_name", "line_no", "reason")
    return good, bad


def checked_messages(lines: DataFrame, day: str | None = None) -> tuple[DataFrame, str]:
    return checked_lines(lines, MESSAGES_PREFIX, MESSAGES_SCHEMA, {"uuid"}, required_uuid={"uuid"}, day=day)


def checked_statuses(lines: DataFrame, day: str | None = None) -> tuple[DataFrame, str]:
    return checked_lines(lines, STATUSES_PREFIX, STATUSES_SCHEMA, {"uuid", "message_uuid"}, day=day)


def parse_messages(lines: DataFrame, day: str | None = None):
    """(typed rows, quarantined lines, day) of the newest messages snapshot."""
    checked, day = checked_messages(lines, day)
    return (*split_checked(checked, MESSAGES_SCHEMA), day)


def parse_statuses(lines: DataFrame, day: str | None = None):
    """(typed rows, quarantined lines, day) of the newest statuses snapshot."""
    checked, day = checked_statuses(lines, day)
    return (*split_checked(checked, STATUSES_SCHEMA), day)
