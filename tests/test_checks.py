"""Every assertion on passing and on failing data."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from msgflow.operators import checks

D = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def day(n):
    return D + dt.timedelta(days=n)


def test_accepted_range(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 6.0), (3, None), (4, 38.5)], "id int, lat double")
    assert sorted(r.id for r in checks.check_accepted_range(df, "lat", 6, 38).collect()) == [1, 4]
    assert [r.id for r in checks.check_accepted_range(df, "lat", 6, 38, inclusive=False).collect()] == [1, 2, 4]
    with pytest.raises(ValueError):
        checks.check_accepted_range(df, "lat")


def test_expression_null_passes(spark):
    df = spark.createDataFrame([(1, 2, 1), (2, 1, 2), (3, None, 1)], "id int, a int, b int")
    assert [r.id for r in checks.check_expression(df, "a >= b").collect()] == [2]
    assert [r.id for r in checks.check_expression(df, ">= 2", column="a").collect()] == [2]


def test_not_empty_string(spark):
    # Six made-up values: the all-space and empty ones fail, NULL passes.
    df = spark.createDataFrame([("a",), ("",), ("   ",), (None,), (" b ",), ("c",)], "v string")
    assert checks.check_not_empty_string(df, "v").count() == 2
    assert checks.check_not_empty_string(df, "v", trim_whitespace=False).count() == 1


def test_not_accepted_values_distinct(spark):
    df = spark.createDataFrame([("sent",), ("deleted",), ("deleted",), (None,)], "s string")
    assert [r.value_field for r in checks.check_not_accepted_values(df, "s", ["deleted", "pending"]).collect()] == ["deleted"]


def test_at_least_one_and_empty_table(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", "x")], "g string, v string")
    assert [(r.g, r.rows) for r in checks.check_at_least_one(df, "v", ["g"]).collect()] == [("a", 2)]
    empty = spark.createDataFrame([], "v string")
    assert checks.check_at_least_one(empty, "v").count() == 1


def test_not_constant(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (2, "b"), (3, None)], "g int, v string")
    assert [(r.g, r.v) for r in checks.check_not_constant(df, "v", ["g"]).collect()] == [(1, "a")]


def test_not_null_proportion(spark):
    df = spark.createDataFrame([("x", 1), ("x", None), ("y", 1)], "g string, v int")
    assert [r.g for r in checks.check_not_null_proportion(df, "v", 0.97, 1.0, ["g"]).collect()] == ["x"]
    assert checks.check_not_null_proportion(spark.createDataFrame([], "v int"), "v", 0.5).count() == 0


def test_unique_combination_nulls_group(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "a")], "a int, b string")
    assert [(r.a, r.b, r.occurrences) for r in checks.check_unique_combination(df, ["a", "b"]).collect()] == [(1, None, 2)]


def test_recency(spark):
    df = spark.createDataFrame([(1, day(0)), (1, day(9)), (2, day(3)), (3, None)], "g int, t timestamp")
    bad = checks.check_recency(df, "t", "day", 1, day(10), group_by=["g"]).collect()
    assert [r.g for r in bad] == [2]
    assert checks.check_recency(df, "t", "day", 1, day(10), group_by=["g"], ignore_time_component=True).count() == 1


@pytest.mark.parametrize("parts", [1, 5])
def test_sequential_values_whole_table(spark, parts):
    ids = [1, 2, 3, 5, 5, 6, 9]
    df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(parts)
    got = sorted((r.id, r.previous_id) for r in checks.check_sequential_values(df, "id").collect())
    assert got == [(5, 3), (5, 5), (9, 6)]


def test_sequential_values_grouped_and_dates(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 7), ("b", 9), (None, 4), (None, 4), ("c", 1), ("c", 2), ("c", None), ("c", None)], "g string, v long")
    got = sorted((r.g or "", r.v) for r in checks.check_sequential_values(df, "v", group_by=["g"]).collect())
    assert got == [("", 4), ("b", 9)]
    dates = spark.createDataFrame([(day(0),), (day(1),), (day(3),)], "t timestamp")
    assert checks.check_sequential_values(dates, "t", interval=1, datepart="day").count() == 1


def _ranges(spark):
    rows = [
        (1, "a", day(0), day(2)),
        (2, "a", day(2), day(4)),  # touches the previous one
        (3, "a", day(3), day(5)),  # overlaps window 2
        (4, "b", day(0), day(0)),  # zero length
        (5, "b", day(1), None),  # NULL upper bound
        (6, "c", day(0), day(1)),
        (7, "c", day(2), day(3)),  # a gap before it
    ]
    return spark.createDataFrame(rows, "w int, k string, lo timestamp, hi timestamp")


def test_exclusive_ranges_modes(spark):
    df = _ranges(spark)

    def bad(**kw):
        out = checks.check_exclusive_ranges(df, "lo", "hi", ["k"], tie_breaker=["w"], **kw)
        return sorted(r.w for r in out.collect())

    assert bad() == [2, 4, 5]
    assert bad(zero_length_range_allowed=True) == [2, 5]
    assert bad(gaps="not_allowed") == [2, 4, 5, 6]
    assert bad(gaps="required") == [1, 2, 4, 5]


def test_relationships(spark):
    child = spark.createDataFrame([(1,), (2,), (2,), (None,)], "p int")
    parent = spark.createDataFrame([(1,)], "id int")
    assert [r.p for r in checks.check_relationships(child, "p", parent, "id").collect()] == [2, 2]


def test_equal_rowcount_one_sided_groups_pass(spark):
    a = spark.createDataFrame([("x",), ("x",), ("y",)], "g string")
    b = spark.createDataFrame([("x",), ("z",)], "g string")
    rows = {r.g: r for r in checks.check_equal_rowcount(a, b, ["g"], ["g"], group_names=["g"]).collect()}
    assert rows["x"].diff_count == 1 and rows["y"].diff_count is None and rows["x"].failures == 1
    strict = checks.check_equal_rowcount(a, b, ["g"], ["g"], group_names=["g"], missing_as_zero=True)
    assert strict.first().failures == 3


def test_fewer_rows(spark):
    small = spark.createDataFrame([(1,)], "a int")
    big = spark.createDataFrame([(1,), (2,)], "a int")
    assert checks.check_fewer_rows(small, big).first().failures == 0
    assert checks.check_fewer_rows(big, big).first().failures == 1
    assert checks.check_fewer_rows(big, small).first().row_count_delta == 1


def test_equality_is_a_set_difference(spark):
    a = spark.createDataFrame([("x",), ("x",), (None,), ("y",)], "v string")
    b = spark.createDataFrame([("x",), ("z",)], "v string")
    got = sorted((r.v or "", r.which_diff) for r in checks.check_equality(a, b).collect())
    assert got == [("", "a_minus_b"), ("y", "a_minus_b"), ("z", "b_minus_a")]


def test_only_parts_that_differ_are_compared(spark):
    rows = [(i % 50, None if i % 7 == 0 else str(i)) for i in range(500)]
    a = spark.createDataFrame(rows, "k int, v string")
    b = spark.createDataFrame(rows[::-1], "k int, v string")
    assert checks.differing_parts(a, b, 64) == [] and checks.check_equality(a, b).isEmpty()
    changed = spark.createDataFrame([*rows[:-1], (7, "new")], "k int, v string")
    assert 1 <= len(checks.differing_parts(a, changed, 64)) <= 2
    got = {tuple(r) for r in checks.check_equality(a, changed).collect()}
    assert got == {(*rows[-1], "a_minus_b"), (7, "new", "b_minus_a")}


def test_cardinality_equality(spark):
    a = spark.createDataFrame([(1,), (1,), (2,)], "k int")
    b = spark.createDataFrame([(1,), (2,), (2,)], "k int")
    got = sorted((r.k, r.num_rows, r.side) for r in checks.check_cardinality_equality(a, "k", b, "k").collect())
    assert got == [(1, 1, "right"), (1, 2, "left"), (2, 1, "left"), (2, 2, "right")]


def test_suite_outcomes(spark):
    none = checks.failures(spark.createDataFrame([], "a int"), "a")
    many = checks.failures(spark.range(101), "c")
    both = checks.failures_where(spark.range(10), {"b": F.col("id") < 5, "d": F.col("id") < 0})
    out = {r.test_name: (r.failures, r.outcome) for r in checks.check_suite([none, both, many]).collect()}
    assert out == {"a": (0, "pass"), "b": (5, "warn"), "c": (101, "error"), "d": (0, "pass")}
