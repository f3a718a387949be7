"""What a word is, for every operator that counts or compares words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of anything but the ASCII space and the controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; NULL for a NULL text."""
    return F.regexp_count(text, F.lit(WORD))
