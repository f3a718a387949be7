"""Hash keys over several columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL part of a surrogate key (kept equal to the keys
# already stored in existing audit logs).
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def _as_text(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def surrogate_key(*cols: Column | str, null_as_empty: bool = False) -> Column:
    """Lower-case hex MD5 of the parts as text joined by '-'.

    A NULL part is written as ``NULL_KEY_PART`` (or as '' with
    ``null_as_empty``). Integers print as plain digits; doubles print the way
    Spark casts them to text (1e7 is '1.0E7'), so keys over doubles depend on
    that form.
    """
    if not cols:
        raise ValueError("surrogate_key needs at least one column")
    fill = F.lit("" if null_as_empty else NULL_KEY_PART)
    parts = [F.coalesce(_as_text(c), fill) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
