"""Export a typed table as binary cells for a wide-column store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.binary import ENCODERS


def cell_export(rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into ``row_key, qualifier, value`` cells; nulls omitted.

    Only int, bigint, float, double and string columns can be exported; any
    other type is refused before a row is read.
    """
    types = {f.name: f.dataType for f in rows.schema.fields}
    entries = []
    for c in columns:
        encode = ENCODERS.get(types[c])
        if encode is None:
            raise TypeError(f"column {c} of type {types[c].simpleString()} cannot be exported")
        entries.append(F.struct(F.lit(c).alias("qualifier"), encode(F.col(c)).alias("value")))
    return rows.select(F.col(key).cast("string").alias("row_key"), F.explode(F.array(*entries)).alias("e")).select(
        "row_key", F.col("e.qualifier").alias("qualifier"), F.col("e.value").alias("value")).where(
        F.col("value").isNotNull())
