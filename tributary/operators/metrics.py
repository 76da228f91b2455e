"""Metric and flight topics: JSON records to typed rows and back.

Decoding is strict about types and lenient about shape: unknown fields are
ignored, missing ones are null, a quoted integer is accepted for a long, and
anything else that is not an integer in the long range becomes null.  Records
that are not one JSON object go to a reject table instead of stopping a job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.json import mark_numbers, parses_as_object, strict_long, unmark_numbers
from tributary.functions.plan import evaluate_once
from tributary.functions.times import parse_with
from tributary.schemas import FLIGHT, METRIC_TEXT

#: The metric jobs' SQL: pass the columns through and add one to ``num``.  The
#: addition wraps like 64-bit two's-complement arithmetic (the largest long plus
#: one is the smallest long) instead of failing; a null ``num`` stays null.
INCREMENT_EXPR = ("CASE WHEN num = 9223372036854775807 THEN -9223372036854775807 - 1 "
                  "ELSE num + 1 END")
INCREMENT_SQL = f"SELECT partition, offset, id, {INCREMENT_EXPR} AS num, ts, timestampOp FROM {{view}}"
METRIC_COLUMNS = ["id", "num", "ts", "timestampOp"]


def reject_reason(raw: Column) -> Column:
    """``tombstone`` for a null value, ``malformed`` unless UTF-8 text of one JSON object."""
    ok = F.coalesce(F.is_valid_utf8(raw), F.lit(False)) & parses_as_object(raw.cast("string"))
    return F.when(raw.isNull(), F.lit("tombstone")).when(~ok, F.lit("malformed"))


def decode_metrics(log: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Typed metric rows with log position and time, plus ``reason`` for undecodable records.

    ``id`` is text (a JSON number becomes its decimal text, digit by digit); ``num`` and
    ``timestampOp`` are longs; ``ts`` is kept as given.  ``keep_raw=True`` also keeps
    ``key`` and ``value`` of undecodable records, for writing them aside.
    """
    raw, text = F.col("value"), F.col("value").cast("string")
    place = ["topic", "partition", "offset", "timestamp"]
    judged = evaluate_once(log, [*place, "value", *(["key"] if keep_raw else [])], reason=reject_reason(raw))
    bad = F.col("reason").isNotNull()
    d = evaluate_once(judged, [*place, "value", "reason", *(["key"] if keep_raw else [])],
                      m=F.when(~bad, F.from_json(text, METRIC_TEXT)))
    # The reader rewrites fractions and exponents, so an id that looks like one is read again.
    exact = F.from_json(mark_numbers(text), METRIC_TEXT)["id"]
    rewritten = F.col("m.id").rlike(r"\A-?[0-9]+[.eE][0-9.eE+\-]*\z")
    return d.select(
        *place,
        F.when(rewritten, unmark_numbers(exact, T.StringType(), F.lit(True))).otherwise(F.col("m.id")).alias("id"),
        strict_long(F.col("m.num")).alias("num"),
        F.col("m.ts").alias("ts"),
        strict_long(F.col("m.timestampOp")).alias("timestampOp"),
        "reason",
        *([F.when(bad, F.col(c)).alias(c) for c in ("key", "value")] if keep_raw else []),
    )


def metric_rows(decoded: DataFrame) -> DataFrame:
    """Decoded metric rows (records that are JSON objects)."""
    return decoded.where(F.col("reason").isNull()).drop("reason")


def metric_rejects(decoded: DataFrame) -> DataFrame:
    """Records that are not JSON objects, with reason ``tombstone`` or ``malformed``."""
    return decoded.where(F.col("reason").isNotNull())


def increment(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The metric jobs' projection: ``id, num + 1 AS num, ts, timestampOp`` with position.

    ``keep`` names further columns to carry along (e.g. the log time).
    """
    return rows.selectExpr("partition", "offset", *keep, "id", f"{INCREMENT_EXPR} AS num", "ts", "timestampOp")


def sql_over(rows: DataFrame, view: str, query: str) -> DataFrame:
    """Register ``rows`` (batch or stream) as ``view`` and run user SQL over it."""
    rows.createOrReplaceTempView(view)
    return rows.sparkSession.sql(query)


def json_encode(rows: DataFrame, columns: Sequence[str] = METRIC_COLUMNS) -> DataFrame:
    """One JSON object per row, null fields left out, numbers as JSON numbers."""
    return rows.select("partition", "offset", F.to_json(F.struct(*columns)).alias("json"))


def json_project(rows: DataFrame, fields: Sequence[str] | str) -> DataFrame:
    """Document body from listed fields in list order; null fields omitted.

    An empty field list is refused when the job is built.
    """
    names = fields.split(",") if isinstance(fields, str) else list(fields)
    if not names or names == [""]:
        raise ValueError("the document field list is empty")
    return rows.select("partition", "offset", F.to_json(F.struct(*names)).alias("body"))


def decode_flights(log: DataFrame) -> DataFrame:
    """The declared twelve-field flight table with log position; non-objects yield no row.

    ``flight`` must be a JSON integer (a quoted flight is null); times are
    read in UTC from ``yyyy-MM-dd HH:mm:ss.SSS`` and ``yyyy-MM-dd HH:mm:ss``;
    other fields are kept as given.
    """
    text_schema = T.StructType([
        T.StructField(f.name, T.IntegerType() if f.name == "flight" else T.StringType())
        for f in FLIGHT.fields])
    raw = F.col("value")
    d = log.where(reject_reason(raw).isNull()).select(
        "partition", "offset", "timestamp", F.from_json(raw.cast("string"), text_schema).alias("f"))
    fields = []
    for f in FLIGHT.fields:
        c = F.col(f"f.{f.name}")
        if f.name == "timestamp_verbose":
            c = parse_millis_time(c)
        elif f.name == "timestamp":
            c = parse_with(c, "yyyy-MM-dd HH:mm:ss")
        fields.append(c.alias(f.name))
    return d.select("partition", "offset", *fields)


def parse_millis_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` text as a timestamp; null unless it matches exactly."""
    shape = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$"
    return F.when(text.rlike(shape), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss.SSS")))
