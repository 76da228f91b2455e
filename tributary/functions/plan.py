"""Plan-shaping helpers.

Catalyst inlines a projected expression into every later reference and pushes
filters below projections.  For cheap expressions that is what we want; for a
JSON parse it means parsing a record once per reference.  :func:`evaluate_once`
computes named expressions in a ``Generate`` node (inline of a one-element
array), which filters and projections cannot be pushed through, so each
expression is evaluated exactly once per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, keep: Sequence[str], **named: Column) -> DataFrame:
    """``df`` with ``keep`` columns and each named expression evaluated once per row."""
    packed = F.array(F.struct(*[expr.alias(name) for name, expr in named.items()]))
    return df.select(*keep, F.inline(packed))
