"""Time windows, watermarks and event-time stamping.

Windows are epoch-aligned tumbling windows, start inclusive.  Event-time
helpers work per log partition in offset order, using the chunked scans of
:mod:`tributary.operators.scan` so that a whole partition is never sorted in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.operators.scan import DEFAULT_CHUNK, offset_chunk, running_max

#: Bounded out-of-orderness of the metric watermark, in milliseconds.
WATERMARK_LAG_MS = 5000


def window_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``seconds`` holding ``ts``."""
    width = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(width)).cast("bigint") * F.lit(width))


def millis_window_start(ms: Column, seconds: int) -> Column:
    """Window start for an epoch-millisecond event time."""
    width = seconds * 1000
    return F.timestamp_millis(F.floor(ms / F.lit(width)).cast("bigint") * F.lit(width))


def collect_keyed(changes: DataFrame, seconds: int = 20, clock: str = "timestamp") -> DataFrame:
    """Per log partition and window: the number of changes and their offsets in order.

    The list is what a per-partition window hands to its sink; it grows with
    the window, so streaming jobs use the micro-batch itself instead.
    """
    return (changes.groupBy("partition", window_start(F.col(clock), seconds).alias("window_start"))
            .agg(F.count("*").alias("n"), F.sort_array(F.collect_list("offset")).alias("offsets")))


def collect_global(rows: DataFrame, seconds: int = 10, clock: str = "timestamp") -> DataFrame:
    """Per window over all partitions: the row count and sorted (partition, offset) positions."""
    pos = F.struct(F.col("partition").alias("partition"), F.col("offset").alias("offset"))
    return (rows.groupBy(window_start(F.col(clock), seconds).alias("window_start"))
            .agg(F.count("*").alias("n"), F.sort_array(F.collect_list(pos)).alias("positions")))


def monotonic_event_time(rows: DataFrame, event_ms: str = "timestampOp",
                         chunk_width: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``event_ms``: the running maximum event time of the record's log partition.

    Stragglers are stamped forward, so none is ever late.  Null before the
    first non-null event time of the partition.
    """
    return running_max(rows, ["partition"], ["offset"], event_ms, "event_ms",
                       offset_chunk("offset", chunk_width), inclusive=True)


def bounded_watermark(rows: DataFrame, event_ms: str = "timestampOp", lag_ms: int = WATERMARK_LAG_MS,
                      chunk_width: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``watermark_ms`` after each record and ``prior_watermark_ms`` before it.

    The watermark is the greatest event time seen so far in the partition
    minus ``lag_ms``; null before any event time.
    """
    chunk = offset_chunk("offset", chunk_width)
    after = running_max(rows, ["partition"], ["offset"], event_ms, "_max_incl", chunk, inclusive=True)
    both = running_max(after, ["partition"], ["offset"], event_ms, "_max_excl", chunk, inclusive=False)
    return (both.withColumn("watermark_ms", F.col("_max_incl") - F.lit(lag_ms))
            .withColumn("prior_watermark_ms", F.col("_max_excl") - F.lit(lag_ms))
            .drop("_max_incl", "_max_excl"))


def late_records(rows: DataFrame, event_ms: str = "timestampOp", lag_ms: int = WATERMARK_LAG_MS,
                 chunk_width: int = DEFAULT_CHUNK) -> DataFrame:
    """Records whose event time is behind the watermark left by earlier records."""
    marked = bounded_watermark(rows, event_ms, lag_ms, chunk_width)
    late = marked.where(F.col(event_ms).isNotNull() & (F.col(event_ms) < F.col("prior_watermark_ms")))
    return late.withColumn("lateness_ms", F.col("prior_watermark_ms") - F.col(event_ms))


def window_counts(rows: DataFrame, event_ms: str, seconds: int = 10, value: str = "num") -> DataFrame:
    """Rows and the sum of ``value`` per tumbling window of an epoch-ms event time."""
    keyed = rows.where(F.col(event_ms).isNotNull())
    return keyed.groupBy(millis_window_start(F.col(event_ms), seconds).alias("window_start")).agg(
        F.count("*").alias("n"), F.sum(F.col(value).cast("decimal(38,0)")).alias("total"))


def daily_max(rows: DataFrame, key: str, ts: str, value: str) -> DataFrame:
    """Greatest ``value`` per key and UTC calendar day, compared in its own type."""
    return rows.groupBy(key, window_start(F.col(ts), 86400).alias("window_start")).agg(
        F.max(value).alias(f"max_{value}"))


def watermarked_counts(rows: DataFrame, event_ms: str = "timestampOp", seconds: int = 10,
                       lag_ms: int = WATERMARK_LAG_MS) -> DataFrame:
    """Streaming count per tumbling event-time window behind a bounded watermark.

    In append mode a window is emitted once the watermark passes its end;
    records older than the watermark are dropped, as the stream engine does.
    Copies of a record (same ``partition`` and ``offset``) count once.
    """
    timed = (rows.where(F.col(event_ms).isNotNull())
             .withColumn("event_time", F.timestamp_millis(F.col(event_ms)))
             .withWatermark("event_time", f"{lag_ms} milliseconds")
             .dropDuplicates(["partition", "offset", "event_time"]))
    return timed.groupBy(F.window("event_time", f"{seconds} seconds")).agg(F.count("*").alias("n")).select(
        F.col("window.start").alias("window_start"), "n")
