"""ORC round trip of a typed table: every scalar, nested values and nulls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_orc(df: DataFrame, path: str) -> None:
    """Write ``df`` as ORC files."""
    df.write.mode("errorifexists").orc(path)


def read_orc(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read chosen columns of an ORC table (the reader prunes the others)."""
    df = spark.read.orc(path)
    return df.select(*columns) if columns else df


def schema_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """One row per column: ``position`` (from 1), ``name`` and lower-case ``type``."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, name string, type string")
