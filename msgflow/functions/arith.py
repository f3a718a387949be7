"""Arithmetic that never fails on NULL or zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def safe_add(*cols: Column | str) -> Column:
    """Row-wise sum with NULL terms counted as 0 (all NULL gives 0)."""
    if not cols:
        raise ValueError("safe_add needs at least one column")
    total = F.coalesce(_c(cols[0]), F.lit(0))
    for c in cols[1:]:
        total = total + F.coalesce(_c(c), F.lit(0))
    return total


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """True division (7/2 = 3.5) that gives NULL for a zero or NULL divisor."""
    return F.try_divide(_c(numerator).cast("double"), _c(denominator).cast("double"))


def width_bucket(value: Column | str, min_value, max_value, num_buckets: int) -> Column:
    """Equal-width bucket 1..n over [min, max); 0 below min, n + 1 at or above max."""
    if num_buckets <= 0:
        raise ValueError("num_buckets must be positive")
    lo = min_value if isinstance(min_value, Column) else F.lit(float(min_value))
    hi = max_value if isinstance(max_value, Column) else F.lit(float(max_value))
    return F.width_bucket(_c(value).cast("double"), lo, hi, F.lit(int(num_buckets))).cast("bigint")
