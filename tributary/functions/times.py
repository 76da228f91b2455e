"""Date and time rules of the jobs, as Spark expressions over whole columns.

The seven patterns below are the project's accepted time formats.  Parsing is
strict: a pattern must cover the whole string with every field zero-padded and
form a real calendar date and time.  Spark's ``try_to_timestamp`` checks the
calendar; an anchored regular expression checks the shape and padding first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The accepted time patterns, in the project's order.
PATTERNS = [
    "yyyy-MM-dd",
    "yyyyMMdd",
    "yyyyMMddHHmmss",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd HH:mm:ss.0",
    "yyyy-MM-dd HH:mm",
    "yyyy/MM/dd HH:mm:ss",
]
#: The standard pattern of metric ``ts`` values.
STANDARD = "yyyy-MM-dd HH:mm:ss"
#: Default zone for rendering epoch milliseconds (China Standard Time).
DEFAULT_ZONE = "Asia/Shanghai"

# Shape of each pattern: fixed-width digit fields and the pattern's literals.
_SHAPES = {
    "yyyy-MM-dd": r"^\d{4}-\d{2}-\d{2}$",
    "yyyyMMdd": r"^\d{8}$",
    "yyyyMMddHHmmss": r"^\d{14}$",
    "yyyy-MM-dd HH:mm:ss": r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$",
    "yyyy-MM-dd HH:mm:ss.0": r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.0$",
    "yyyy-MM-dd HH:mm": r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$",
    "yyyy/MM/dd HH:mm:ss": r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}$",
}
# Spark datetime pattern for each accepted pattern (the literal ".0" quoted).
_SPARK_PATTERN = {p: p.replace(".0", ".'0'") if p.endswith(".0") else p for p in PATTERNS}


def parse_with(text: Column, pattern: str) -> Column:
    """Timestamp (session zone) of ``text`` in ``pattern``; null when it does not match."""
    shape = _SHAPES[pattern]
    return F.when(
        text.rlike(shape),
        F.try_to_timestamp(text, F.lit(_SPARK_PATTERN[pattern])),
    )


def is_valid(text: Column, pattern: str = STANDARD) -> Column:
    """True when ``text`` is a valid date-time in ``pattern`` (false for null)."""
    return F.coalesce(parse_with(text, pattern).isNotNull(), F.lit(False))


def matching_pattern(text: Column) -> Column:
    """The first accepted pattern that ``text`` matches, or null."""
    expr = None
    for p in PATTERNS:
        cond = parse_with(text, p).isNotNull()
        expr = F.when(cond, F.lit(p)) if expr is None else expr.when(cond, F.lit(p))
    return expr


def parse_any(text: Column) -> Column:
    """Timestamp of ``text`` under whichever accepted pattern matches it."""
    return F.coalesce(*[parse_with(text, p) for p in PATTERNS])


def epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp."""
    return F.unix_millis(ts)


def format_epoch_millis(ms: Column, pattern: str = STANDARD, zone: str = DEFAULT_ZONE) -> Column:
    """Render epoch milliseconds as local time of ``zone`` (session runs in UTC).

    Sub-second digits are dropped, never rounded, because the pattern has none.
    """
    return F.date_format(F.from_utc_timestamp(F.timestamp_millis(ms), zone), pattern)


def day_start(ts: Column) -> Column:
    """Start of the calendar day of ``ts`` (00:00:00)."""
    return F.date_trunc("day", ts)


def day_end(ts: Column) -> Column:
    """Last second of the calendar day of ``ts`` (23:59:59)."""
    return F.date_trunc("day", ts) + F.expr("INTERVAL 86399 SECONDS")
