"""Text rules of the replicated tables.

A value that is null, empty or only whitespace is stored as the two characters
``\\N``.  "Whitespace" is Java's ``Character.isWhitespace``: ASCII space and
controls (tab, line breaks, form feed, FS..US) and the Unicode space, line and
paragraph separators (U+3000 among them), but *not* the no-break spaces
U+00A0, U+2007 and U+202F.  Spark's ``rlike`` uses Java regular expressions,
where that class is ``\\p{javaWhitespace}``.  Other values are kept untrimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The two-character null sentinel written for blank values.
NULL_SENTINEL = "\\N"
#: Column that marks a soft-deleted row or document.
DELETE_FLAG = "DELETE_FLAG"

_BLANK = r"^\p{javaWhitespace}*$"


def is_blank(value: Column) -> Column:
    """True for null, empty or whitespace-only text."""
    return value.isNull() | value.rlike(_BLANK)


def null_sentinel(value: Column) -> Column:
    """Replace a blank value by ``\\N``; keep any other value as it is."""
    return F.when(is_blank(value), F.lit(NULL_SENTINEL)).otherwise(value)


def sentinel_map(image: Column) -> Column:
    """Apply :func:`null_sentinel` to every value of a string map."""
    return F.transform_values(image, lambda _k, v: null_sentinel(v))
