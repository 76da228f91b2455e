"""Streaming jobs run end to end over a landed log, and their restart drills.

A job reads its topic as a stream (``maxFilesPerTrigger`` files per
micro-batch; a single-file table is one batch), runs to the end of the
available data, and returns the table it maintains.  A restart drill stops the
job right after one output of a batch is written -- before the next -- and
restarts it on the same checkpoint; the outputs must equal an uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import metrics as m
from tributary.operators import windows as win
from tributary.plans.cdc import once, valid
from tributary.plans.common import job, run_dir
from tributary.plans.metrics import metric_input
from tributary.session import for_batch, table_path
from tributary.sources.logs import log_partitions, read_log, stream_log
from tributary.streaming import hooks
from tributary.streaming.flight_jobs import DailyMaxJob
from tributary.streaming.ledger import BatchOutput, StopPoint
from tributary.streaming.metric_jobs import MetricJob, MonotonicCounts, decoded_stream, run_to_end, sql_stream
from tributary.streaming.mirror import FeedMirror
from tributary.streaming.replicate import Replication, ReplicationConfig

#: Upper bound of landed files per micro-batch: keeps each batch (and anything
#: derived from one batch) bounded while a backlog drains.
FILES_PER_BATCH = 1000
USER_QUERY = "SELECT partition, offset, id, num FROM metrics WHERE num > 1000"


def replicate(spark: SparkSession, log_path: str, root: str, config: ReplicationConfig = ReplicationConfig(),
              stop_at: tuple[int, str] | None = None, files_per_batch: int = FILES_PER_BATCH) -> Replication:
    """Run the replication job over a log folder to its end (restarting once after a drill stop)."""
    rep = Replication(spark, root, config, stop_at=stop_at)
    changes = stream_log(spark, log_path, config.topic, max_files_per_trigger=files_per_batch)
    try:
        run_to_end(rep.start(changes, available_now=True))
    except Exception as e:  # the drill's stop arrives wrapped in a streaming failure
        if stop_at is None or not _is_drill_stop(e):
            raise
        rep.stop_at = None
        run_to_end(rep.start(changes, available_now=True))
    return rep


def _is_drill_stop(e: Exception) -> bool:
    return isinstance(e, StopPoint) or StopPoint.__name__ in str(e)


@job
def job_cdc_replicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the change log; returns the wide-row table after the whole log."""
    rep = replicate(spark, table_path(data_dir, "change_log"), run_dir(spark, "job_cdc_replicate"))
    return rep.wide_table()


#: The current ledger and its history, side by side.
TOPICS = (
    ReplicationConfig(),
    ReplicationConfig(topic="test_his", table="test_his", index="test_his_index", index_fields="seq_no,status,amount",
                      output_topic="my-topic-his"),
)


@job
def job_cdc_replicate_topics(spark: SparkSession, data_dir: str, configs: Sequence[ReplicationConfig] = TOPICS) -> DataFrame:
    """Replicate several topics at once, each under its own settings; returns all tables and documents."""
    path, root = table_path(data_dir, "change_log"), run_dir(spark, "job_cdc_replicate_topics")
    running = []
    for config in configs:
        rep = Replication(spark, f"{root}/{config.topic}", config)
        changes = stream_log(spark, path, config.topic, max_files_per_trigger=FILES_PER_BATCH)
        running.append((rep, rep.start(changes, available_now=True)))
    outputs = []
    for rep, query in running:
        run_to_end(query)
        outputs.append(rep.wide_table().select(F.lit(rep.config.table).alias("target"), "row_key", "col", "val"))
        outputs.append(rep.documents().select(F.lit(rep.config.index).alias("target"), F.col("doc_id").alias("row_key"),
                                              F.col("field").alias("col"), F.col("value").alias("val")))
    return reduce(DataFrame.unionByName, outputs)


@job
def job_feed_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a copy of the source tables from the published change feed; returns the copy."""
    mirror = FeedMirror(spark, run_dir(spark, "job_feed_mirror"))
    run_to_end(mirror.start(stream_log(spark, table_path(data_dir, "feed_log"), max_files_per_trigger=FILES_PER_BATCH)))
    return mirror.table()


@job
def job_cdc_replicate_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replication stopped between two writes of a batch and restarted from its checkpoint."""
    rep = replicate(spark, table_path(data_dir, "change_log"), run_dir(spark, "job_cdc_replicate_restart"),
                    stop_at=(0, "cells"))
    return rep.wide_table()


@job
def job_cdc_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every replication output from the whole log as one batch; returns the documents."""
    rep = Replication(spark, run_dir(spark, "job_cdc_backfill"))
    rep.process_batch(read_log(spark, table_path(data_dir, "change_log"), rep.config.topic), 0)
    return rep.documents()


@job
def multi_sink_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows written to each output per micro-batch of the replication stream."""
    rep = replicate(spark, table_path(data_dir, "change_log"), run_dir(spark, "multi_sink_fanout"))
    parts = []
    for name, out in [("rejects", rep.rejects), ("cells", rep.cells.batches), ("docs", rep.docs.batches), ("feed", rep.feed)]:
        parts.append(out.read().groupBy("batch_id").agg(F.count("*").alias("rows"))
                     .withColumn("output", F.lit(name)))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.select("batch_id", "output", "rows")


@job
def checkpoint_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both stream families resumed after a stop between writes; returns the resumed state."""
    rep = replicate(spark, table_path(data_dir, "change_log"), run_dir(spark, "checkpoint_resume_cdc"),
                    stop_at=(0, "rejects"))
    fan = _metric_fanout(spark, data_dir, run_dir(spark, "checkpoint_resume_metrics"), stop_at=(0, "console"))
    wide = rep.wide_table().select(F.lit("wide_row").alias("table"), F.col("row_key").alias("key"),
                                   "col", F.col("val").alias("value"))
    up = fan.upserted()
    cols = [c for c in up.columns if c != "id"]
    rows = up.select(F.lit("metric_upsert").alias("table"), F.col("id").alias("key"),
                     F.explode(F.create_map(*[x for c in cols for x in (F.lit(c), F.col(c).cast("string"))]))
                     .alias("col", "value"))
    return wide.unionByName(rows)


# -- metric jobs -------------------------------------------------------------

def _metric_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_log(spark, table_path(data_dir, "metric_log"), None, max_files_per_trigger=FILES_PER_BATCH)


def _incremented_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return sql_stream(_metric_stream(spark, data_dir), m.INCREMENT_SQL.format(view="metrics"))


def _run_metric(job_: MetricJob, rows: DataFrame, handler, restart: bool) -> None:
    try:
        run_to_end(job_.start(rows, handler))
    except Exception as e:
        if not restart or not _is_drill_stop(e):
            raise
        run_to_end(job_.start(rows, handler))


def _metric_fanout(spark: SparkSession, data_dir: str, root: str,
                   stop_at: tuple[int, str] | None = None) -> MetricJob:
    fan = MetricJob(spark, root, stop_at=stop_at)
    _run_metric(fan, _incremented_stream(spark, data_dir), fan.fanout, restart=stop_at is not None)
    return fan


@job
def job_metric_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream metric records through the increment SQL and print every result row."""
    sink = MetricJob(spark, run_dir(spark, "job_metric_sql"))
    _run_metric(sink, _incremented_stream(spark, data_dir), sink.print_rows, restart=False)
    return sink.printed_rows()


@job
def sql_over_stream(spark: SparkSession, data_dir: str, query: str = USER_QUERY) -> DataFrame:
    """User SQL over the decoded metric stream registered as view ``metrics``."""
    rows = sql_stream(_metric_stream(spark, data_dir), query)
    root = run_dir(spark, "sql_over_stream")
    sink = MetricJob(spark, root)
    out = BatchOutput(spark, f"{root}/result")

    def write(batch: DataFrame, batch_id: int) -> None:
        for_batch(batch)
        out.write(batch.dropDuplicates(["partition", "offset"]), batch_id)

    _run_metric(sink, rows, write, restart=False)
    return out.read().drop("batch_id").dropDuplicates(["partition", "offset"])


@job
def console_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print each decoded metric record (as lines of the job's console log)."""
    sink = MetricJob(spark, run_dir(spark, "console_sink"))
    _run_metric(sink, decoded_stream_rows(spark, data_dir), sink.print_rows, restart=False)
    return sink.console.read()


def decoded_stream_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded_stream(_metric_stream(spark, data_dir)).select(
        "partition", "offset", "id", "num", "ts", "timestampOp")


@job
def job_metric_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print, upsert by id and index every incremented metric row; returns the upserted table."""
    return _metric_fanout(spark, data_dir, run_dir(spark, "job_metric_fanout")).upserted()


@job
def job_metric_fanout_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fan-out stopped after its upsert write and restarted; returns the upserted table."""
    fan = _metric_fanout(spark, data_dir, run_dir(spark, "job_metric_fanout_restart"), stop_at=(0, "table"))
    return fan.upserted()


def metric_windows(spark: SparkSession, log_path: str, root: str, code: hooks.WindowCode = hooks.window_size,
                   schema: str = hooks.WINDOW_SIZE_SCHEMA, files_per_batch: int = FILES_PER_BATCH) -> MetricJob:
    """Upsert the incremented rows of a metric log window by window and run ``code`` on each window."""
    rows = sql_stream(stream_log(spark, log_path, max_files_per_trigger=files_per_batch),
                      m.INCREMENT_SQL.replace("FROM", ", timestamp FROM").format(view="metrics"))
    windows = MetricJob(spark, root, hook=(code, schema), partitions=log_partitions(spark, log_path))
    if windows.partitions:
        run_to_end(windows.start(rows, windows.windowed))
        windows.finish_windows()
    return windows


@job
def job_metric_windowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremented rows in 10-second windows; each is upserted and passed to a hook as a whole."""
    return metric_windows(spark, table_path(data_dir, "metric_log"), run_dir(spark, "job_metric_windowed")).upserted()


@job
def job_metric_window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings far above the median of their 10-second window, found by window code on the stream."""
    return metric_windows(spark, table_path(data_dir, "metric_log"), run_dir(spark, "job_metric_window_alerts"),
                          hooks.far_above_median, hooks.ALERT_SCHEMA).hook_results()


@job
def batch_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the example batch hook (set-up, per-batch rows, tear-down) over the metric rows."""
    rows = metric_input(spark, data_dir).select("partition", "offset")
    return hooks.batch_process(rows, hooks.BatchSummary, hooks.BATCH_SUMMARY_SCHEMA)


@job
def window_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Example window code over every 20-second window of each log partition's valid changes."""
    changes = once(valid(spark, data_dir).select("partition", "offset", "timestamp", "row_key", "op_type"))
    return hooks.window_summary(changes, seconds=20)


@job
def metric_window_counts_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming count per 10-second event-time window with a 5-second watermark (append mode)."""
    counts = win.watermarked_counts(decoded_stream_rows(spark, data_dir), "timestampOp", seconds=10)
    root = run_dir(spark, "metric_window_counts_watermarked")
    out = BatchOutput(spark, f"{root}/counts")
    query = (counts.writeStream.outputMode("append")
             .foreachBatch(lambda b, i: out.write(b, i))
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True).start())
    run_to_end(query)
    return out.read().drop("batch_id")


@job
def metric_window_counts_monotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming counts and sums per 10-second window of the monotonic event clock (final result)."""
    counter = MonotonicCounts(spark, run_dir(spark, "metric_window_counts_monotonic"))
    run_to_end(counter.start(_incremented_stream(spark, data_dir)))
    return counter.counts()


@job
def job_daily_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream flight messages; highest altitude text per flight and UTC day, published as JSON records."""
    daily = DailyMaxJob(spark, run_dir(spark, "job_daily_max"))
    stream = stream_log(spark, table_path(data_dir, "flight_log"), None, max_files_per_trigger=FILES_PER_BATCH)
    run_to_end(daily.start(stream))
    return daily.publish()
