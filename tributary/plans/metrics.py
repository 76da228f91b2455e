"""Batch jobs over the metric and flight topics.

Each function takes ``(spark, data_dir)`` and returns its result; jobs that
maintain an output also write it under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions import times
from tributary.operators import metrics as m
from tributary.operators import windows as win
from tributary.plans.common import job, run_dir, write_json, write_parquet
from tributary.schemas import LOG_COLUMNS
from tributary.session import table_path
from tributary.sources.logs import distinct_positions, read_log

DOC_FIELDS = "id,num"


def metric_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, table_path(data_dir, "metric_log"))


def metric_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded metric rows: each position once, undecodable records left out.

    Copies of a record are exact, so they are dropped after decoding, where rows are narrow.
    """
    return m.metric_rows(m.decode_metrics(metric_log(spark, data_dir))).dropDuplicates(["partition", "offset"])


def _write_rejects(decoded: DataFrame, path: str) -> DataFrame:
    """Write undecodable records aside with their log columns, each position once."""
    rejected = m.metric_rejects(decoded).dropDuplicates(["partition", "offset"])
    return write_parquet(rejected.select(*LOG_COLUMNS, "reason"), path)


@job
def metric_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed metric table (written), with undecodable records quarantined."""
    out = run_dir(spark, "metric_decode")
    # Both outputs read this copy; raw bytes are kept of the undecodable records only.
    decoded = m.decode_metrics(metric_log(spark, data_dir), keep_raw=True).persist()
    try:
        _write_rejects(decoded, f"{out}/rejects")
        table = m.metric_rows(decoded).select("partition", "offset", "timestamp", *m.METRIC_COLUMNS)
        return write_parquet(table.dropDuplicates(["partition", "offset"]), f"{out}/metrics")
    finally:
        decoded.unpersist()


@job
def metric_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric records that cannot be decoded, written with their log columns."""
    decoded = m.decode_metrics(metric_log(spark, data_dir), keep_raw=True)
    return _write_rejects(decoded, f"{run_dir(spark, 'metric_rejects')}/rejects").select("partition", "offset", "reason")


@job
def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded metric rows back to JSON text, null fields left out."""
    return m.json_encode(metric_input(spark, data_dir))


@job
def json_project(spark: SparkSession, data_dir: str, fields: str = DOC_FIELDS) -> DataFrame:
    """Document bodies from the incremented rows; appended to the index without ids."""
    bodies = m.json_project(m.increment(metric_input(spark, data_dir)), fields)
    return write_parquet(bodies, f"{run_dir(spark, 'json_project')}/test_index")


@job
def json_table_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight topic as the declared twelve-field table."""
    log = read_log(spark, table_path(data_dir, "flight_log"))
    return m.decode_flights(distinct_positions(log))


# -- time helpers -----------------------------------------------------------

@job
def time_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time rendered as China Standard Time text."""
    rows = metric_input(spark, data_dir)
    return rows.select("partition", "offset", times.format_epoch_millis(F.col("timestampOp")).alias("formatted"))


@job
def time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time strings parsed strictly under the seven accepted patterns."""
    rows = metric_input(spark, data_dir)
    return rows.select("partition", "offset", "ts",
                       times.epoch_millis(times.parse_any(F.col("ts"))).alias("epoch_ms"),
                       times.matching_pattern(F.col("ts")).alias("pattern"))


@job
def time_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows split by whether ``ts`` is valid in the standard pattern (both parts written)."""
    rows = metric_input(spark, data_dir).select("partition", "offset", "ts",
                                                 times.is_valid(F.col("ts")).alias("valid"))
    out = run_dir(spark, "time_validate")
    rows = write_parquet(rows, f"{out}/all")
    write_parquet(rows.where("valid"), f"{out}/valid")
    write_parquet(rows.where("NOT valid"), f"{out}/invalid")
    return rows


@job
def day_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and end of each row's calendar day as ``yyyyMMddHHmmss``."""
    rows = metric_input(spark, data_dir)
    ts = times.parse_with(F.col("ts"), times.STANDARD)
    fmt = "yyyyMMddHHmmss"
    return rows.select("partition", "offset",
                       F.date_format(times.day_start(ts), fmt).alias("day_start"),
                       F.date_format(times.day_end(ts), fmt).alias("day_end"))


# -- windows and event time -------------------------------------------------

@job
def window_collect_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """All incremented metric rows of each 10-second window of the log time."""
    inc = m.increment(metric_input(spark, data_dir), keep=["timestamp"])
    return win.collect_global(inc, seconds=10)


@job
def monotonic_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running maximum event time per log partition."""
    rows = metric_input(spark, data_dir).select("partition", "offset", "timestampOp")
    return win.monotonic_event_time(rows).select("partition", "offset", "event_ms")


@job
def watermark_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watermark after each record: running maximum event time minus five seconds."""
    rows = metric_input(spark, data_dir).select("partition", "offset", "timestampOp")
    return win.bounded_watermark(rows).select("partition", "offset", "watermark_ms")


@job
def metric_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records behind the watermark left by earlier records of their partition."""
    rows = metric_input(spark, data_dir).select("partition", "offset", "id", "timestampOp")
    late = win.late_records(rows)
    return late.select("partition", "offset", "id", "timestampOp",
                       F.col("prior_watermark_ms").alias("watermark_ms"), "lateness_ms")


@job
def metric_window_counts_monotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and sum of incremented ``num`` per 10-second window of the monotonic event time."""
    stamped = win.monotonic_event_time(metric_input(spark, data_dir))
    inc = m.increment(stamped, keep=["event_ms"])
    return win.window_counts(inc, "event_ms", seconds=10, value="num")


@job
def metric_num_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count and approximate p50/p90/p99 of ``num`` per device id."""
    rows = metric_input(spark, data_dir).where(F.col("id").isNotNull() & F.col("num").isNotNull())
    # One sketch per device: accuracy 10,000 (rank error 1e-4) keeps each small.
    q = F.percentile_approx("num", [0.5, 0.9, 0.99], 10000)
    return rows.groupBy("id").agg(F.count("*").alias("n"), q.alias("q")).select(
        "id", "n", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


# -- building blocks of the metric jobs, as whole-table jobs --------------------

@job
def metric_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metric SQL over every decoded record: ``id, num + 1, ts, timestampOp``."""
    rows = metric_input(spark, data_dir)
    return m.sql_over(rows, "metrics", m.INCREMENT_SQL.format(view="metrics"))


@job
def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremented metric rows upserted by id; null values never overwrite."""
    from tributary.operators import state
    rows = m.increment(metric_input(spark, data_dir))
    table = state.keyed_upsert(rows, "id", m.METRIC_COLUMNS)
    return write_parquet(table, f"{run_dir(spark, 'keyed_upsert')}/test/info")


@job
def doc_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incremented metric row appended as a new document (no id) to ``test_index``."""
    bodies = m.json_project(m.increment(metric_input(spark, data_dir)), DOC_FIELDS)
    docs = bodies.select(F.lit("test_index").alias("index"), "partition", "offset", F.col("body").alias("doc"))
    out = f"{run_dir(spark, 'doc_append')}/test_index"
    return write_parquet(docs, out)


@job
def nonempty_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight rows whose altitude text is present and not empty."""
    flights = json_table_source(spark, data_dir)
    return flights.where(F.col("altitude") != "")


@job
def daily_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest altitude text per flight and UTC day (text order)."""
    kept = nonempty_filter(spark, data_dir).where(
        F.col("flight").isNotNull() & F.col("timestamp_verbose").isNotNull())
    return win.daily_max(kept, "flight", "timestamp_verbose", "altitude")


@job
def batch_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window batches turned back into single records, in batch order."""
    batches = window_collect_global(spark, data_dir)
    return batches.select("window_start", F.posexplode("positions").alias("seq", "p")).select(
        "window_start", "seq", F.col("p.partition").alias("partition"), F.col("p.offset").alias("offset"))
