"""Text predicates and transforms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker the chat export writes in place of a media attachment.
MEDIA_MARKER = "<Media omitted>"


def is_blank(col: Column) -> Column:
    """NULL, or empty once leading and trailing space characters are removed."""
    return col.isNull() | (F.trim(col) == F.lit(""))


def is_missing(col: Column) -> Column:
    """NULL or exactly the empty string (no trimming)."""
    return col.isNull() | (col == F.lit(""))


def has_media(col: Column) -> Column:
    """Whether the text holds the media marker, ignoring case; false for NULL."""
    return F.coalesce(F.lower(col).contains(MEDIA_MARKER.lower()), F.lit(False))


def char_length(col: Column) -> Column:
    """Number of Unicode characters (code points); NULL for NULL."""
    return F.char_length(col)


def blank_to_null(col: Column) -> Column:
    """Exactly '' becomes NULL; nothing is trimmed."""
    return F.nullif(col, F.lit(""))
