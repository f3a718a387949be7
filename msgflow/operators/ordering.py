"""Whole-table order without a single-partition window.

A window with ``orderBy`` but no ``partitionBy`` runs in one task. These
operators get the same answers in parallel:

1. ``repartitionByRange`` over the full ordering splits the table into
   contiguous, balanced runs of the order. Because the ordering includes the
   tie-breaking columns, even a key that holds a third of all rows is spread
   over many partitions.
2. Within each run, rows are sorted and get their position.
3. A per-partition summary (row count, first and last row) has one row per
   partition, so its size is bounded by the partition count, not by the data;
   it is broadcast back to carry offsets and boundary rows across partitions.

Range bounds come from sampling whose seed depends on the plan, so two
exchanges of the same data may split it differently. The split runs are
therefore written once with a reliable ``checkpoint()`` (to the session's
checkpoint folder) and every branch reads that copy: the counts, boundary rows
and positions always describe the same partitions, also after an executor is
lost. Neighbour values are only taken from ordering columns, so rows that tie
on every ordering column are interchangeable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from msgflow.session import checkpoint_dir

# Largest group a single task may sort in a per-group window; above it the
# range-split operators below take over.
HOT_GROUP_ROWS = 5_000_000

_PART = "_range_part"
_POS = "_range_pos"
_LOCAL = "_range_local"


def _num_partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return int(num_partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def largest_group(df: DataFrame, keys: list) -> int:
    """Row count of the largest group (a partial aggregate; one scalar)."""
    top = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0]
    return int(top or 0)


def range_sorted(df: DataFrame, order: list[Column], num_partitions: int | None = None) -> DataFrame:
    """``df`` split into ordered runs, with partition id and position within it."""
    n = _num_partitions(df, num_partitions)
    s = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    s = s.withColumn(_PART, F.spark_partition_id())
    s = s.withColumn(_POS, F.monotonically_increasing_id())
    # monotonically_increasing_id is (partition id << 33) + row index in the partition.
    s = s.withColumn(_LOCAL, F.col(_POS) - F.shiftleft(F.col(_PART).cast("bigint"), 33))
    checkpoint_dir(df.sparkSession)
    return s.checkpoint(eager=True)


def global_row_number(
    df: DataFrame, order: list[Column], name: str = "row_number", num_partitions: int | None = None
) -> DataFrame:
    """Number all rows 1..n in ``order``; ties among identical rows take any order."""
    s = range_sorted(df, order, num_partitions)
    counts = s.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running count of earlier partitions.
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select(_PART, "_offset")
    numbered = s.join(F.broadcast(offsets), on=_PART, how="inner")
    numbered = numbered.withColumn(name, (F.col("_offset") + F.col(_LOCAL) + 1).cast("bigint"))
    return numbered.drop(_PART, _POS, _LOCAL, "_offset")


def sort_key(*columns: Column) -> Column:
    """One text that sorts like several whole numbers (ascending, NULL last)."""
    digits = [F.lpad(F.hex(c.cast("long").bitwiseXOR(F.lit(-(2**63)))), 16, "0") for c in columns]
    return F.concat(*[F.coalesce(d, F.lit("~")) for d in digits])


def split_points(df: DataFrame, key: Column, ranges: int) -> list[str]:
    """Up to ``ranges - 1`` values of ``key`` that cut ``df`` into about equal ranges.

    They come from 20 rows per range, those with the smallest hashes, so the same
    rows give the same points however they are partitioned.
    """
    keys = df.select(key.alias("key"))
    sample = sorted(r.key for r in keys.orderBy(F.xxhash64("key"), "key").limit(20 * ranges).collect())
    return sorted({sample[len(sample) * i // ranges] for i in range(1, ranges)}) if sample else []


def range_of(key: Column, points: list[str]) -> Column:
    """How many of the sorted ``points`` are not above ``key``, by binary search."""
    if not points:
        return F.lit(0)
    known = F.split(F.lit(",".join(points)), ",")  # folds into one constant
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(len(points).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(known, at + step - 1) <= key, at + step).otherwise(at))


def number_by_ranges(df: DataFrame, key: Column, order: list[Column], name: str, num_partitions: int | None = None) -> DataFrame:
    """Number all rows 1..n in ``order``, which has to agree with ``key`` (see ``sort_key``).

    Split points and the number of rows per range are found from the keys alone.
    They are constants of the plan, so whole rows move once, straight to the task
    that numbers their range, and a lost task finds the same rows again. Rows
    with equal keys share a range.
    """
    rows = df.withColumn(_PART, range_of(key, split_points(df, key, 4 * _num_partitions(df, num_partitions))))
    earlier = Window.orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(F.col(_PART).alias("_at")).agg(F.count("*").alias("_n"))
    starts = counts.select("_at", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))  # one row per range
    in_range = Window.partitionBy(_PART).orderBy(*order)
    numbered = rows.withColumn(name, F.row_number().over(in_range)).join(F.broadcast(starts), F.col(_PART) == F.col("_at"))
    return numbered.withColumn(name, F.col("_start") + F.col(name)).drop(_PART, "_at", "_start")


def _in_pieces(df: DataFrame, group: str, places: list[Column]) -> tuple[DataFrame, DataFrame]:
    """``df`` split into ranges by group and ``places``, and those of its rows whose group may lie in several ranges.

    There are fewer such groups than split points, and together they have at
    most two pieces per range.
    """
    key = sort_key(F.xxhash64(group), *places)
    points = split_points(df, key, 4 * _num_partitions(df, None))
    rows = df.withColumn(_PART, range_of(key, points))
    return rows, rows.where(F.substring(key, 1, 16).isin(sorted({p[:16] for p in points})))


def _with_earlier(rows: DataFrame, pieces: DataFrame, group: str, total: Column) -> DataFrame:
    """Add ``_earlier``: ``total`` over the earlier pieces of the row's group, NULL if there are none."""
    before = Window.partitionBy(group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    known = pieces.select(F.col(group).alias("_group"), F.col(_PART).alias("_at"), total.over(before).alias("_earlier"))
    here = F.col("_group").eqNullSafe(F.col(group)) & (F.col("_at") == F.col(_PART))
    return rows.join(F.broadcast(known), here, "left").drop("_group", "_at")


def number_in_groups(df: DataFrame, group: str, places: list[Column], order: list[Column], name: str) -> DataFrame:
    """Number the rows of each ``group`` (NULL is one) 1..n in ``order``, which starts with the whole numbers ``places``.

    Rows are split as in ``number_by_ranges``, so a group of any size spreads over the tasks.
    """
    rows, cut = _in_pieces(df, group, places)
    numbered = rows.withColumn(name, F.row_number().over(Window.partitionBy(_PART, group).orderBy(*order)).cast("bigint"))
    pieces = cut.groupBy(group, _PART).agg(F.count("*").alias("_n"))
    numbered = _with_earlier(numbered, pieces, group, F.sum("_n"))
    return numbered.withColumn(name, F.col(name) + F.coalesce("_earlier", F.lit(0))).drop(_PART, "_earlier")


def previous_in_group(df: DataFrame, group: str, places: list[Column], order: list[str], name: str) -> DataFrame:
    """Add the first column of ``order`` from the row before in each ``group``; NULL for the first row.

    Rows are ordered (ascending, NULL last) and split as in ``number_in_groups``.
    """
    rows, cut = _in_pieces(df, group, places)
    here = Window.partitionBy(_PART, group).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    # The order is ascending, so the last value of earlier pieces is their greatest.
    pieces = cut.groupBy(group, _PART).agg(F.max(order[0]).alias("_last"))
    before = F.lag(F.struct(F.col(order[0]).alias("value"))).over(here)
    linked = _with_earlier(rows.withColumn(name, before), pieces, group, F.max("_last"))
    return linked.withColumn(name, F.coalesce(name, F.struct(F.col("_earlier").alias("value")))["value"]).drop(_PART, "_earlier")


def with_neighbours(
    df: DataFrame,
    order: list[Column],
    cols: list[str],
    prefix: str = "prev_",
    direction: str = "previous",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the previous (or next) row's values of ``cols`` in the whole-table order.

    ``cols`` must be ordering columns. The first (or last) row overall gets NULLs.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    s = range_sorted(df, order, num_partitions)
    w = Window.partitionBy(_PART).orderBy(_LOCAL)
    shift = F.lag if direction == "previous" else F.lead
    local = s
    for c in cols:
        local = local.withColumn(f"{prefix}{c}", shift(F.col(c), 1).over(w))
    local = local.withColumn("_edge", shift(F.lit(1), 1).over(w).isNull())

    # Boundary row of each non-empty partition: its last row (for 'previous')
    # or its first row (for 'next'), carried to the neighbouring partition.
    # Both are found without sorting: the first row has local index 0, the
    # last one the partition's greatest index (a hash aggregate, then a
    # broadcast lookup of one row per partition).
    if direction == "previous":
        last = s.groupBy(_PART).agg(F.max(_LOCAL).alias(_LOCAL))
        edge_rows = s.join(F.broadcast(last), on=[_PART, _LOCAL], how="inner")
    else:
        edge_rows = s.filter(F.col(_LOCAL) == 0)
    bounds = edge_rows.select(_PART, F.struct(*[F.col(c) for c in cols]).alias("_bound"))
    carry_w = Window.orderBy(_PART)
    carry = F.lag("_bound", 1).over(carry_w) if direction == "previous" else F.lead("_bound", 1).over(carry_w)
    bounds = bounds.select(_PART, carry.alias("_carry"))

    joined = local.join(F.broadcast(bounds), on=_PART, how="inner")
    for c in cols:
        joined = joined.withColumn(
            f"{prefix}{c}", F.when(F.col("_edge"), F.col("_carry")[c]).otherwise(F.col(f"{prefix}{c}"))
        )
    return joined.drop(_PART, _POS, _LOCAL, "_edge", "_carry")


def with_nearest_marked(
    df: DataFrame, order: list[Column], mark: Column, cols: list[str], num_partitions: int | None = None
) -> DataFrame:
    """Add ``before`` and ``after``: structs of ``cols`` of the nearest marked rows
    up to and behind each row in the whole-table order, NULL where there is none.

    A marked row is its own ``before``.
    """
    s = range_sorted(df.withColumn("_marked", F.when(mark, F.struct(*cols))), order, num_partitions)
    up_to_here = Window.partitionBy(_PART).orderBy(_LOCAL).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    behind = Window.partitionBy(_PART).orderBy(F.col(_LOCAL).desc()).rowsBetween(Window.unboundedPreceding, -1)
    # The last and first marked row of each run, carried over any runs without one.
    place = F.when(F.col("_marked").isNotNull(), F.col(_LOCAL))
    ends = s.groupBy(_PART).agg(F.max_by("_marked", place).alias("_last"), F.min_by("_marked", place).alias("_first"))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    later = Window.orderBy(F.col(_PART).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(
        _PART,
        F.last("_last", ignorenulls=True).over(earlier).alias("_earlier"),
        F.last("_first", ignorenulls=True).over(later).alias("_later"),
    )
    return (
        s.withColumn("before", F.last("_marked", ignorenulls=True).over(up_to_here))
        .withColumn("after", F.last("_marked", ignorenulls=True).over(behind))
        .join(F.broadcast(carried), _PART)
        .withColumn("before", F.coalesce("before", "_earlier"))
        .withColumn("after", F.coalesce("after", "_later"))
        .drop(_PART, _POS, _LOCAL, "_marked", "_earlier", "_later")
    )
