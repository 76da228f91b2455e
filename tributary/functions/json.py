"""JSON helpers built from Spark's own expressions (no Python per row).

Spark's JSON readers turn an unquoted number into its *normalized* text
(``1.50`` becomes ``1.5``, ``1e3`` becomes ``1000.0``).  Change images must keep
the producer's literal text, so :func:`mark_numbers` turns every bare number into a
marked JSON string, and :func:`unmark_numbers` takes the marks out of what was read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A JSON token: a string (escapes allowed; possessive quantifiers keep the Java
# regex engine from recursing on long texts), a number, a literal or punctuation.
_TOKEN = r'("(?:[^"\\]++|\\.)*+"|-?[0-9][0-9.eE+\-]*|true|false|null|[{}\[\]:,])'
# What precedes and follows a bare number.  Texts in which this does not occur have
# no number to mark; where it occurs inside a string, the tokenizer finds none.
_BARE_NUMBER_HINT = r'[:\[,]\s*+-?[0-9][0-9.eE+\-]*+\s*+[,}\]]'
_NUMBER = r"-?[0-9][0-9.eE+\-]*"


def has_bare_number(text: Column) -> Column:
    """True when a JSON text may hold an unquoted number."""
    return text.rlike(_BARE_NUMBER_HINT)


def mark_numbers(text: Column) -> Column:
    """Return ``text`` with every bare JSON number as a string of a mark and its exact digits.

    Tokenizing costs more than a search, so ask :func:`has_bare_number` first.
    """
    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), 1)
    marked = F.transform(tokens, lambda t: F.when(t.rlike(r"^-?[0-9]"), F.concat(F.lit('"\\u0001'), t, F.lit('"'))).otherwise(t))
    return F.array_join(marked, "")


def unmark_numbers(value: Column, kind: T.DataType, marked: Column) -> Column:
    """A text, or a map of texts, read from :func:`mark_numbers` output, with plain numbers again."""
    def plain(text: Column) -> Column:
        whole = F.regexp_replace(text, rf"^\x01({_NUMBER})\z", "$1")
        return F.regexp_replace(whole, rf'"\\u0001({_NUMBER})"', "$1")
    clean = F.transform_values(value, lambda _, v: plain(v)) if isinstance(kind, T.MapType) else plain(value)
    return F.when(marked, clean).otherwise(value)


def braced_object(text: Column) -> Column:
    """Whether a text starts with ``{`` and ends with ``}`` around JSON whitespace."""
    core = F.btrim(text, F.lit(" \t\r\n"))
    return core.startswith("{") & core.endswith("}")


def parse_whole(text: Column) -> Column:
    """A variant array of the text's JSON value and a mark made from the text, or null.

    Spark's parser stops after the first value, so text after it would go
    unnoticed.  Read the value at ``$[0]``, and only where :func:`read_whole` holds.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), F.xxhash64(text).cast("string"), F.lit('"]')))


def read_whole(parsed: Column, text: Column) -> Column:
    """Whether the :func:`parse_whole` result of a text holds one value and nothing else."""
    return F.coalesce(F.try_variant_get(parsed, "$[1]", "string") == F.xxhash64(text).cast("string"), F.lit(False))


def parses_as_object(text: Column) -> Column:
    """True when a string is one JSON object (no repeated field names, no trailing text)."""
    return (
        text.isNotNull()
        & F.coalesce(braced_object(text), F.lit(False))
        & read_whole(parse_whole(text), text)
    )


def strict_long(text: Column) -> Column:
    """Text of an integer (optionally signed) as a long; anything else is null.

    Fractions, exponents, blanks and values beyond the long range give null.
    """
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint"))
