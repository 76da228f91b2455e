"""A wide-column store export as a table, and the reads a store client makes.

The export has one row per cell version: ``row_key, family, qualifier, value,
version``.  Row keys compare as UTF-8 bytes, which is Spark's string order, so
a key range is a plain string range and reaches the Parquet scan as pushed
filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(cells: DataFrame) -> DataFrame:
    """Latest version of every cell: ``row_key, family, qualifier, value, version, n_versions``."""
    latest = F.max_by(F.struct("value", "version"), "version").alias("l")
    return cells.groupBy("row_key", "family", "qualifier").agg(latest, F.count("*").alias("n_versions")).select(
        "row_key", "family", "qualifier", F.col("l.value").alias("value"),
        F.col("l.version").alias("version"), "n_versions")


def range_scan(cells: DataFrame, family: str, start: str | None, stop: str | None) -> DataFrame:
    """Latest cells of one family with ``start <= row_key < stop`` (bytes order)."""
    cond = F.col("family") == family
    if start is not None:
        cond = cond & (F.col("row_key") >= start)
    if stop is not None:
        cond = cond & (F.col("row_key") < stop)
    return latest_versions(cells.where(cond)).select("row_key", "qualifier", "value", "version")


def row_concat(scanned: DataFrame, sep: str = "_") -> DataFrame:
    """Per row key, cell values joined with ``sep`` in qualifier (byte) order.

    A row holds one entry per column, so the list per key is bounded by the
    row's width.
    """
    ordered = F.sort_array(F.collect_list(F.struct("qualifier", "value")))
    return scanned.groupBy("row_key").agg(
        F.array_join(F.transform(ordered, lambda e: e["value"]), sep).alias("joined"))


def rows_with_maps(cells: DataFrame) -> DataFrame:
    """Current view of the whole store: one row per (row_key, family) with a column map."""
    latest = latest_versions(cells)
    return latest.groupBy("row_key", "family").agg(
        F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("cells"),
        F.sum("n_versions").alias("n_versions"))
