"""Data assertions. Each returns its violations as a DataFrame (empty = pass).

``group_by`` runs an assertion per group. Assertions over the whole table in
order (sequential values, exclusive ranges) use the range-split neighbour
operator, so neither needs a single-partition window nor puts a hot group in
one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgflow.operators.ordering import with_neighbours


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _bound(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.expr(value)
    return F.lit(value)


def check_accepted_range(df: DataFrame, column: str, min_value=None, max_value=None, inclusive: bool = True) -> DataFrame:
    """Rows outside [min, max] (or the open range); bounds may be column expressions. NULL passes."""
    if min_value is None and max_value is None:
        raise ValueError("give min_value, max_value or both")
    c = _c(column)
    bad = F.lit(False)
    if min_value is not None:
        bad = bad | ((c < _bound(min_value)) if inclusive else (c <= _bound(min_value)))
    if max_value is not None:
        bad = bad | ((c > _bound(max_value)) if inclusive else (c >= _bound(max_value)))
    return df.filter(F.coalesce(bad, F.lit(False)))


def check_expression(df: DataFrame, expression: str, column: str | None = None) -> DataFrame:
    """Rows where the SQL predicate is false (NULL passes). With ``column`` the
    expression is a suffix such as ``'>= 1'``."""
    text = f"{column} {expression}" if column else expression
    return df.filter(F.coalesce(~F.expr(text), F.lit(False)))


def check_not_empty_string(df: DataFrame, column: str, trim_whitespace: bool = True) -> DataFrame:
    """Rows whose value is '' (after trimming spaces by default). NULL passes."""
    c = _c(column)
    value = F.trim(c) if trim_whitespace else c
    return df.filter(value == F.lit(""))


def check_not_accepted_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """The distinct forbidden values that occur, as ``value_field``."""
    c = _c(column)
    return df.filter(c.isin(list(values))).select(c.alias("value_field")).distinct()


def check_at_least_one(df: DataFrame, column: str, group_by: list[str] | None = None) -> DataFrame:
    """Groups without a single non-NULL value (an empty ungrouped table fails)."""
    grouped = df.groupBy(*(group_by or []))
    agg = grouped.agg(F.count(_c(column)).alias("_non_null"), F.count(F.lit(1)).alias("rows"))
    return agg.filter(F.col("_non_null") == 0).drop("_non_null")


def check_not_constant(df: DataFrame, column: str, group_by: list[str] | None = None) -> DataFrame:
    """Groups whose non-NULL values are all one value; all-NULL groups pass."""
    c = _c(column)
    agg = df.groupBy(*(group_by or [])).agg(F.count_distinct(c).alias("_distinct"), F.min(c).alias(column))
    return agg.filter(F.col("_distinct") == 1).drop("_distinct")


def check_not_null_proportion(
    df: DataFrame, column: str, at_least: float, at_most: float = 1.0, group_by: list[str] | None = None
) -> DataFrame:
    """Groups whose non-NULL share lies outside [at_least, at_most]."""
    share = F.try_divide(F.count(_c(column)).cast("double"), F.count(F.lit(1)).cast("double"))
    agg = df.groupBy(*(group_by or [])).agg(share.alias("proportion"))
    return agg.filter((F.col("proportion") < at_least) | (F.col("proportion") > at_most))


def check_unique_combination(df: DataFrame, columns: list[str]) -> DataFrame:
    """Key tuples occurring more than once (NULLs group together), with ``occurrences``."""
    agg = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences"))
    return agg.filter(F.col("occurrences") > 1)


_UNITS = {
    "microsecond": "MICROSECOND",
    "millisecond": "MILLISECOND",
    "second": "SECOND",
    "minute": "MINUTE",
    "hour": "HOUR",
    "day": "DAY",
    "week": "WEEK",
    "month": "MONTH",
    "quarter": "QUARTER",
    "year": "YEAR",
}


def _shift(ts: Column, datepart: str, amount: int) -> Column:
    unit = _UNITS.get(datepart.lower())
    if unit is None:
        raise ValueError(f"unknown datepart {datepart!r}")
    return F.timestamp_add(unit, F.lit(amount), ts)


def check_recency(
    df: DataFrame,
    field: str,
    datepart: str,
    interval: int,
    as_of: dt.datetime,
    group_by: list[str] | None = None,
    ignore_time_component: bool = False,
) -> DataFrame:
    """Groups whose newest ``field`` is older than ``as_of`` minus the interval."""
    value = _c(field)
    threshold = _shift(F.lit(as_of).cast("timestamp"), datepart, -int(interval))
    if ignore_time_component:
        value = F.to_date(value)
        threshold = F.to_date(threshold)
    agg = df.groupBy(*(group_by or [])).agg(F.max(value).alias("most_recent"))
    return agg.filter(F.col("most_recent") < threshold)


def check_sequential_values(
    df: DataFrame,
    column: str,
    interval: int = 1,
    datepart: str | None = None,
    group_by: list[str] | None = None,
) -> DataFrame:
    """Rows that do not equal the previous row's value plus the step, in value
    order (per group). The first row passes, a repeated value fails, and a NULL
    value passes, as nothing can be said about it. The whole table is split by
    range, so groups of any size spread over the tasks."""
    groups = list(group_by or [])
    order = [F.col(g).asc_nulls_first() for g in groups] + [F.col(column).asc_nulls_last()]
    cols = [*groups, column]
    marked = df.select(*cols).withColumn("_row", F.lit(1))
    with_prev = with_neighbours(marked, order, [*cols, "_row"], prefix="_prev_")
    same = F.col("_prev__row").isNotNull()
    for g in groups:
        same = same & F.col(f"_prev_{g}").eqNullSafe(F.col(g))
    prev = F.col(f"_prev_{column}")
    expected = prev + F.lit(interval) if datepart is None else _shift(prev, datepart, interval)
    return with_prev.filter(same & (F.col(column) != expected)).select(*cols, prev.alias(f"previous_{column}"))


def check_exclusive_ranges(
    df: DataFrame,
    lower: str,
    upper: str,
    partition_by: list[str] | None = None,
    gaps: str = "allowed",
    zero_length_range_allowed: bool = False,
    tie_breaker: list[str] | None = None,
) -> DataFrame:
    """Rows whose range is malformed or collides with the next range of its partition.

    Ranges are ordered by lower then upper bound (NULL last). A row fails when
    lower < upper (<= with zero length allowed) is not true, or when it has a
    next range and upper <= / = / < next lower (gaps allowed / not_allowed /
    required) is not true. NULL bounds fail. The whole table is split by range,
    so partitions of any size spread over the tasks.
    """
    if gaps not in ("allowed", "not_allowed", "required"):
        raise ValueError("gaps must be 'allowed', 'not_allowed' or 'required'")
    parts = list(partition_by or [])
    ties = list(tie_breaker or [])
    order = (
        [F.col(p).asc_nulls_first() for p in parts]
        + [F.col(lower).asc_nulls_last(), F.col(upper).asc_nulls_last()]
        + [F.col(t).asc_nulls_last() for t in ties]
    )
    keep = list(df.columns)
    marked = df.withColumn("_row", F.lit(1))
    cols = [*parts, lower, upper, *ties, "_row"]
    with_next = with_neighbours(marked, order, cols, prefix="_next_", direction="next")
    # The last row overall has no next row, so its carried marker is NULL.
    has_next = F.col("_next__row").isNotNull()
    for p in parts:
        has_next = has_next & F.col(f"_next_{p}").eqNullSafe(F.col(p))
    lo, hi, nxt = F.col(lower), F.col(upper), F.col(f"_next_{lower}")
    range_ok = (lo <= hi) if zero_length_range_allowed else (lo < hi)
    if gaps == "allowed":
        next_ok = hi <= nxt
    elif gaps == "not_allowed":
        next_ok = hi == nxt
    else:
        next_ok = hi < nxt
    bad = ~F.coalesce(range_ok, F.lit(False)) | (has_next & ~F.coalesce(next_ok, F.lit(False)))
    return with_next.filter(bad).select(*keep)


def check_relationships(
    child: DataFrame,
    child_column: str,
    parent: DataFrame,
    parent_column: str,
    from_condition: str | None = None,
    to_condition: str | None = None,
) -> DataFrame:
    """Child rows with a non-NULL key that matches no parent key (after filters)."""
    kids = child.filter(_c(child_column).isNotNull())
    if from_condition:
        kids = kids.filter(F.expr(from_condition))
    parents = parent
    if to_condition:
        parents = parents.filter(F.expr(to_condition))
    keys = parents.select(_c(parent_column).alias("_parent_key"))
    return kids.join(keys, _c(child_column) == F.col("_parent_key"), "left_anti")


def _counts(df: DataFrame, group_by: list, name: str) -> DataFrame:
    return df.groupBy(*group_by).agg(F.count(F.lit(1)).alias(name))


def check_equal_rowcount(
    a: DataFrame, b: DataFrame, group_by_a: list | None = None, group_by_b: list | None = None,
    group_names: list[str] | None = None, missing_as_zero: bool = False,
) -> DataFrame:
    """Row counts per group of both tables and their absolute difference.

    A group present on one side only gets a NULL difference and passes unless
    ``missing_as_zero``. ``failures`` (sum of differences) is on every row.
    """
    ga, gb = list(group_by_a or []), list(group_by_b or group_by_a or [])
    names = group_names or [f"g{i}" for i in range(len(ga))]
    ca = a.select(*[_c(g).alias(n) for g, n in zip(ga, names)]).transform(lambda d: _counts(d, names, "count_a"))
    cb = b.select(*[_c(g).alias(n) for g, n in zip(gb, names)]).transform(lambda d: _counts(d, names, "count_b"))
    if names:
        joined = ca.join(cb, on=names, how="full")
    else:
        joined = ca.unionByName(cb, allowMissingColumns=True).agg(
            F.max("count_a").alias("count_a"), F.max("count_b").alias("count_b")
        )
    left = F.coalesce(F.col("count_a"), F.lit(0)) if missing_as_zero else F.col("count_a")
    right = F.coalesce(F.col("count_b"), F.lit(0)) if missing_as_zero else F.col("count_b")
    with_diff = joined.withColumn("diff_count", F.abs(left - right))
    total = with_diff.select(F.coalesce(F.sum("diff_count"), F.lit(0)).cast("bigint")).scalar()
    return with_diff.withColumn("failures", total)


def check_fewer_rows(a: DataFrame, b: DataFrame, group_by: list[str] | None = None) -> DataFrame:
    """Whether ``a`` has fewer rows than ``b``: ``row_count_delta`` is the excess,
    1 when equal, else 0; ``failures`` sums the deltas."""
    groups = list(group_by or [])
    ca, cb = _counts(a, groups, "count_a"), _counts(b, groups, "count_b")
    if groups:
        joined = ca.join(cb, on=groups, how="full")
    else:
        joined = ca.unionByName(cb, allowMissingColumns=True).agg(
            F.coalesce(F.max("count_a"), F.lit(0)).alias("count_a"), F.coalesce(F.max("count_b"), F.lit(0)).alias("count_b")
        )
    diff = F.col("count_a") - F.col("count_b")
    delta = F.when(diff > 0, diff).when(diff == 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    with_delta = joined.withColumn("row_count_delta", delta)
    total = with_delta.select(F.coalesce(F.sum("row_count_delta"), F.lit(0)).cast("bigint")).scalar()
    return with_delta.withColumn("failures", total)


def differing_parts(a: DataFrame, b: DataFrame, parts: int) -> list[int]:
    """Which ``parts`` of two tables, cut by a hash of the row, don't hold the same rows equally often.

    Only a count and a digest per part and table are exchanged.
    """
    h = F.xxhash64(*a.columns)
    digest = [F.count("*").alias("n"), F.sum(F.shiftrightunsigned(h, 32)).alias("high"), F.sum(h.bitwiseAND(0xFFFFFFFF)).alias("low")]
    digests = [rows.groupBy(F.pmod(h, F.lit(parts)).alias("part")).agg(*digest) for rows in (a, b)]
    same = digests[0].unionByName(digests[1]).groupBy("part", "n", "high", "low").count().where("count = 1")
    return sorted({r.part for r in same.select("part").collect()})


def check_equality(a: DataFrame, b: DataFrame, columns: list[str] | None = None, parts: int = 1024) -> DataFrame:
    """Symmetric set difference of two tables (duplicates ignored, NULL is a value).

    Digests of ``parts`` are compared first, so where the tables agree no row is
    shuffled. The rest is grouped once, with repeats combined before the shuffle.
    """
    cols = columns or a.columns
    sides = [a.select(*cols), b.select(*cols)]
    differ = differing_parts(*sides, parts)
    part = F.pmod(F.xxhash64(*cols), F.lit(parts))
    if len(differ) < parts:
        sides = [rows.where(part.isin(differ)) for rows in sides]
    tagged = sides[0].withColumn("which_diff", F.lit("a_minus_b")).unionByName(sides[1].withColumn("which_diff", F.lit("b_minus_a")))
    found = tagged.groupBy(*cols).agg(F.min("which_diff").alias("which_diff"), F.max("which_diff").alias("_last"))
    return found.where("which_diff = _last").drop("_last")


def check_cardinality_equality(a: DataFrame, column_a: str, b: DataFrame, column_b: str, name: str | None = None) -> DataFrame:
    """(value, row count) pairs found on one side only, tagged 'left' or 'right'."""
    key = name or column_a
    la = a.groupBy(_c(column_a).alias(key)).agg(F.count(F.lit(1)).alias("num_rows"))
    rb = b.groupBy(_c(column_b).alias(key)).agg(F.count(F.lit(1)).alias("num_rows"))
    left = la.subtract(rb).withColumn("side", F.lit("left"))
    right = rb.subtract(la).withColumn("side", F.lit("right"))
    return left.unionByName(right)


def check_suite(results: list[DataFrame], warn_above: int = 0, error_above: int = 100) -> DataFrame:
    """One row per test: its failure count and 'pass', 'warn' or 'error'.

    ``results`` are DataFrames of (test_name, failures) rows, from
    ``failures`` (count the rows of a violations DataFrame) or
    ``failures_where`` (several row conditions on one table in one scan).
    Failures above ``error_above`` are errors, above ``warn_above`` warnings.
    """
    if not results:
        raise ValueError("check_suite needs at least one test")
    rows = results[0]
    for part in results[1:]:
        rows = rows.unionByName(part)
    outcome = (
        F.when(F.col("failures") > error_above, "error").when(F.col("failures") > warn_above, "warn").otherwise("pass")
    )
    return rows.select("test_name", F.col("failures").cast("bigint"), outcome.alias("outcome"))


def failures(violations: DataFrame, name: str) -> DataFrame:
    """One (test_name, failures) row counting the violation rows."""
    return violations.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("test_name"), "failures")


def failures_where(df: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    """(test_name, failures) rows for several row conditions, from one aggregate."""
    counts = df.agg(*[F.count(F.when(cond, F.lit(1))).alias(name) for name, cond in conditions.items()])
    return counts.unpivot([], list(conditions), "test_name", "failures")
