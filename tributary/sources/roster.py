"""Loaders of person records into the wide-column store.

Two inputs, each one line per record with its position ``line_no``:

* comma-separated ``key,name,age`` lines, split on every comma without quoting
  or trimming, trailing empty fields dropped first (so ``k,n,`` has two fields);
* JSON objects ``{name, age, sex, sid}`` mapped to columns ``name, age, sex``
  under row key ``sid``;
* positional records (field 0 the key, then ``name`` and ``age``).

A loader upserts cells: per (row key, column) the value of the greatest
``line_no`` wins, and a null or absent field writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.json import parses_as_object, strict_long


def _fields(line):
    return F.split(F.regexp_replace(line, ",+$", ""), ",", -1)


def csv_reason():
    fields = _fields(F.col("value"))
    return (F.when(F.size(fields) < 3, F.lit("short_line"))
            .when(F.get(fields, 0) == "", F.lit("missing_key")))


def csv_cells(lines: DataFrame, family: str = "cf1") -> DataFrame:
    """Cell writes of valid CSV lines: ``row_key, family, qualifier, value, line_no``."""
    fields = _fields(F.col("value"))
    ok = lines.where(csv_reason().isNull())
    return ok.select(
        "line_no", F.get(fields, 0).alias("row_key"),
        F.explode(F.array(F.struct(F.lit("name").alias("q"), F.get(fields, 1).alias("v")),
                          F.struct(F.lit("age").alias("q"), F.get(fields, 2).alias("v")))).alias("c"),
    ).select("row_key", F.lit(family).alias("family"), F.col("c.q").alias("qualifier"),
             F.col("c.v").alias("value"), "line_no")


def positional_cells(rows, columns=("name", "age"), family: str = "info"):
    """Cell writes of positional records: field 0 is the row key, then ``columns`` in order.

    ``rows`` has ``line_no`` and an array column ``fields``; null fields write
    nothing, and rows without a key are skipped.
    """
    entries = F.array(*[F.struct(F.lit(c).alias("q"), F.get(F.col("fields"), i + 1).cast("string").alias("v"))
                        for i, c in enumerate(columns)])
    keyed = rows.where(F.get(F.col("fields"), 0).isNotNull() & (F.get(F.col("fields"), 0) != ""))
    return keyed.select("line_no", F.get(F.col("fields"), 0).cast("string").alias("row_key"),
                        F.explode(entries).alias("c")).where(F.col("c.v").isNotNull()).select(
        "row_key", F.lit(family).alias("family"), F.col("c.q").alias("qualifier"),
        F.col("c.v").alias("value"), "line_no")


def json_reason():
    text = F.col("value")
    sid = F.get_json_object(text, "$.sid")
    return (F.when(~parses_as_object(text), F.lit("malformed"))
            .when(sid.isNull() | (sid == ""), F.lit("missing_key")))


def json_cells(lines: DataFrame, family: str = "info") -> DataFrame:
    """Cell writes of valid JSON person records under the field-to-column mapping."""
    text_schema = "name string, age string, sex string, sid string"
    ok = lines.where(json_reason().isNull()).select("line_no", F.from_json("value", text_schema).alias("p"))
    age = strict_long(F.col("p.age")).cast("string")
    entries = F.array(
        F.struct(F.lit("name").alias("q"), F.col("p.name").alias("v")),
        F.struct(F.lit("age").alias("q"), age.alias("v")),
        F.struct(F.lit("sex").alias("q"), F.col("p.sex").alias("v")))
    return ok.select("line_no", F.col("p.sid").alias("row_key"), F.explode(entries).alias("c")).where(
        F.col("c.v").isNotNull()).select(
        "row_key", F.lit(family).alias("family"), F.col("c.q").alias("qualifier"),
        F.col("c.v").alias("value"), "line_no")


def upsert_cells(cell_writes: DataFrame) -> DataFrame:
    """Per (row_key, family, qualifier) the value with the greatest ``line_no``."""
    return cell_writes.groupBy("row_key", "family", "qualifier").agg(
        F.max_by("value", "line_no").alias("value"))


def rejects(csv_lines: DataFrame, json_lines: DataFrame) -> DataFrame:
    """Every refused line of both loaders: ``source, line_no, reason``."""
    c = csv_lines.select(F.lit("csv").alias("source"), "line_no", csv_reason().alias("reason"))
    j = json_lines.select(F.lit("json").alias("source"), "line_no", json_reason().alias("reason"))
    return c.unionByName(j).where(F.col("reason").isNotNull())

