"""Streaming jobs over the metric topic.

All jobs decode the stream with :func:`tributary.operators.metrics.decode_metrics`
and run the project's increment SQL on a temporary view of the stream, then write
each micro-batch replay-safely.  A record that an earlier batch has processed is
dropped (:mod:`tributary.streaming.positions`), so every record counts once.  Tables that
fold many rows (the upsert, window totals) are saved from time to time, and reads
cover the saved fold and later batches only.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tributary.operators import metrics as m
from tributary.operators import state
from tributary.operators import windows as win
from tributary.session import for_batch
from tributary.streaming import hooks
from tributary.streaming.ledger import BatchOutput, Folded, StopPoint
from tributary.streaming.positions import SeenPositions

ROW_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("id", T.StringType()), T.StructField("num", T.LongType()),
    T.StructField("ts", T.StringType()), T.StructField("timestampOp", T.LongType()),
])
TIMED_SCHEMA = T.StructType([*ROW_SCHEMA.fields, T.StructField("timestamp", T.TimestampType())])
#: Greatest log time per partition, in microseconds.
REACHED_SCHEMA = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("reached", T.LongType())])
DOC_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("body", T.StringType()),
])
LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType())])
#: The upserted table: per id and column the last value that isn't null, with its position.
UPSERT_SCHEMA = T.StructType([T.StructField("id", T.StringType())] + [
    T.StructField(f.name, T.StructType([T.StructField("offset", T.LongType()), T.StructField("partition", T.IntegerType()),
                                        T.StructField("value", f.dataType)])) for f in ROW_SCHEMA.fields[3:]])
#: Lower than any log time.
NEVER = -(1 << 62)


def decoded_stream(stream: DataFrame) -> DataFrame:
    """Metric rows of a log stream (undecodable records dropped)."""
    return m.metric_rows(m.decode_metrics(stream))


def sql_stream(stream: DataFrame, query: str, view: str = "metrics") -> DataFrame:
    """Register the decoded stream as ``view`` and return the (append) result of ``query``."""
    return m.sql_over(decoded_stream(stream), view, query)


def console_lines(rows: DataFrame) -> DataFrame:
    """Printable form of rows: one JSON line each."""
    return rows.select(F.to_json(F.struct(*rows.columns)).alias("value"))


@dataclass
class MetricJob:
    """Outputs of a metric streaming job under ``root``.

    ``hook`` is the code that :meth:`windowed` runs on each window, with the schema of
    its result.  ``partitions`` are the log partitions whose progress closes windows, and
    ``delay_seconds`` tells how far log times may run backwards within a partition.
    """

    spark: SparkSession
    root: str
    index_fields: str = "id,num"
    window_seconds: int = 10
    stop_at: tuple[int, str] | None = None
    hook: tuple | None = None
    partitions: Collection[int] = ()
    delay_seconds: int = 3 * 3600
    save_every: int = 50

    def __post_init__(self):
        r = self.root.rstrip("/")
        self.console = BatchOutput(self.spark, f"{r}/console", LINE_SCHEMA, fmt="text")
        self.rows = BatchOutput(self.spark, f"{r}/rows", ROW_SCHEMA)
        self.table = Folded(self.spark, f"{r}/test/info", UPSERT_SCHEMA, state.fold_upserts)
        self.docs = BatchOutput(self.spark, f"{r}/test_index", DOC_SCHEMA)
        self.hooks = BatchOutput(self.spark, f"{r}/hook")
        self.held = BatchOutput(self.spark, f"{r}/held", TIMED_SCHEMA)
        self.reached = BatchOutput(self.spark, f"{r}/reached", REACHED_SCHEMA)
        self.late = BatchOutput(self.spark, f"{r}/late", TIMED_SCHEMA)
        self.seen = SeenPositions(self.spark, f"{r}/seen")
        self.checkpoint = f"{r}/_checkpoint"

    def _write(self, out: BatchOutput | Folded, df: DataFrame, batch_id: int, name: str) -> None:
        out.write(df, batch_id)
        if self.stop_at == (batch_id, name):
            self.stop_at = None
            raise StopPoint(f"stopped after writing {name} of batch {batch_id}")

    def _upsert(self, rows: DataFrame, batch_id: int) -> None:
        self._write(self.table, state.upsert_writes(rows, "id", UPSERT_SCHEMA.fieldNames()), batch_id, "table")

    def _done(self, rows: DataFrame, batch_id: int) -> None:
        """Remember the batch's positions, and save the folds when it is time."""
        self.seen.add(rows, batch_id)
        if (batch_id + 1) % self.save_every == 0:
            self.seen.table.save(batch_id)
            self.table.save(batch_id)

    # -- per-batch work -------------------------------------------------------
    def print_rows(self, batch: DataFrame, batch_id: int) -> None:
        """Console output: every row as a line of the batch's log."""
        for_batch(batch)
        rows = self.seen.unseen(batch, batch_id).persist()
        try:
            self._write(self.console, console_lines(rows), batch_id, "console")
            self._write(self.rows, rows.select(ROW_SCHEMA.fieldNames()), batch_id, "rows")
            self._done(rows, batch_id)
        finally:
            rows.unpersist()

    def fanout(self, batch: DataFrame, batch_id: int) -> None:
        """Print, upsert by id and index every row of one batch."""
        for_batch(batch)
        rows = self.seen.unseen(batch, batch_id).persist()
        try:
            self._write(self.console, console_lines(rows), batch_id, "console")
            self._upsert(rows, batch_id)
            self._write(self.docs, m.json_project(rows, self.index_fields), batch_id, "docs")
            self._done(rows, batch_id)
        finally:
            rows.unpersist()

    def windowed(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert each tumbling window of the log time and run the hook on it, once it is complete.

        A window is complete when every one of ``partitions`` has come ``delay_seconds``
        past its end, so a partition whose first record comes late holds all windows back,
        and an idle one does until :meth:`finish_windows`.  Rows of open windows wait for the
        next batch.  A row that comes after its window nevertheless is upserted and
        listed in ``late``.
        """
        if not self.partitions:
            raise ValueError("windows close by the progress of the log partitions: name them")
        for_batch(batch)
        rows = self.seen.unseen(batch.select(TIMED_SCHEMA.fieldNames()), batch_id).persist()
        try:
            closed_before = self._closed(batch_id - 1)
            reached = rows.groupBy("partition").agg(F.max(F.unix_micros("timestamp")).alias("reached"))
            earlier = self.reached.batch(batch_id - 1)
            if earlier is not None:
                reached = reached.unionByName(earlier).groupBy("partition").agg(F.max("reached").alias("reached"))
            self._write(self.reached, reached, batch_id, "reached")
            closed, end = self._closed(batch_id), self._window_end()
            late = rows.where(end <= closed_before)
            held = self.held.batch(batch_id - 1)
            waiting = rows.where(end > closed_before)
            waiting = waiting if held is None else waiting.unionByName(held)
            self._write(self.late, late, batch_id, "late")
            self._write(self.held, waiting.where(end > closed), batch_id, "held")
            self._hand_on(waiting.where(end <= closed), late, batch_id)
            self._done(rows, batch_id)
        finally:
            rows.unpersist()

    def finish_windows(self) -> None:
        """Hand on the windows still held when the log has ended; the job isn't resumed after that."""
        last = max(self.held.committed(), default=None)
        if last is not None:
            rows = self.held.batch(last)
            self._hand_on(rows, rows.limit(0), last + 1)

    def _closed(self, batch_id: int) -> int:
        """Time (microseconds) up to which windows are complete after a batch."""
        rows = self.reached.batch(batch_id)
        reached = {} if rows is None else {r["partition"]: r["reached"] for r in rows.collect()}
        return min(reached.get(p, NEVER) for p in self.partitions) - self.delay_seconds * 1_000_000

    def _window_end(self) -> Column:
        """End of a row's window in microseconds."""
        return F.unix_micros(win.window_start(F.col("timestamp"), self.window_seconds)) + F.lit(self.window_seconds * 1_000_000)

    def _hand_on(self, complete: DataFrame, late: DataFrame, batch_id: int) -> None:
        self._upsert(complete.unionByName(late), batch_id)
        windows = complete.withColumn("window_start", win.window_start(F.col("timestamp"), self.window_seconds))
        code, schema = self.hook or (hooks.window_size, hooks.WINDOW_SIZE_SCHEMA)
        self._write(self.hooks, hooks.window_apply(windows, ["window_start"], code, schema), batch_id, "hook")

    # -- running ---------------------------------------------------------------
    def start(self, rows: DataFrame, handler, available_now: bool = True,
              trigger_seconds: int = 10) -> StreamingQuery:
        writer = rows.writeStream.foreachBatch(handler).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime=f"{trigger_seconds} seconds")
        return writer.start()

    # -- results ---------------------------------------------------------------
    def printed_rows(self) -> DataFrame:
        return self.rows.read().drop("batch_id")

    def upserted(self) -> DataFrame:
        """The wide-row table keyed by id: per column the last non-null value."""
        return state.upserted_rows(self.table.read())

    def documents(self) -> DataFrame:
        """Indexed documents, one per record."""
        return self.docs.read().drop("batch_id")

    def hook_results(self) -> DataFrame:
        """What the window code returned, over all windows."""
        return self.hooks.read().drop("batch_id")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


CLOCK_SCHEMA = T.StructType([T.StructField("partition", T.IntegerType()),
                             T.StructField("max_ms", T.LongType())])
TOTAL_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("n", T.LongType()),
                             T.StructField("total", T.DecimalType(38, 0))])


class EventClock:
    """Running maximum event time per log partition, carried from batch to batch.

    Each batch stores the clock of every partition seen so far and reads only the
    clock of the batch before it (one row per log partition, so it is broadcast).  Within
    a batch the stamping is the chunked scan of
    :func:`tributary.operators.windows.monotonic_event_time`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.marks = BatchOutput(spark, path, CLOCK_SCHEMA)

    def stamp(self, rows: DataFrame, batch_id: int, event_ms: str = "timestampOp") -> DataFrame:
        """Add ``event_ms``, the running maximum over all batches up to this one."""
        stamped, before = win.monotonic_event_time(rows, event_ms), self.marks.batch(batch_id - 1)
        if before is None:
            return stamped
        return (stamped.join(F.broadcast(before.withColumnRenamed("max_ms", "_carried")), "partition", "left")
                .withColumn("event_ms", F.greatest("event_ms", "_carried")).drop("_carried"))

    def commit(self, stamped: DataFrame, batch_id: int) -> None:
        """Store the clock after a batch."""
        now, before = stamped.select("partition", F.col("event_ms").alias("max_ms")), self.marks.batch(batch_id - 1)
        now = now if before is None else now.unionByName(before)
        self.marks.write(now.groupBy("partition").agg(F.max("max_ms").alias("max_ms")), batch_id)


def _add_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start").agg(F.sum("n").alias("n"), F.sum("total").cast("decimal(38,0)").alias("total"))


@dataclass
class MonotonicCounts:
    """Stream of incremented metric rows stamped by the event clock, counted per window.

    Only the totals of each window are kept.  Partitions are read in offset order.
    """

    spark: SparkSession
    root: str
    seconds: int = 10
    save_every: int = 50

    def __post_init__(self):
        r = self.root.rstrip("/")
        self.clock = EventClock(self.spark, f"{r}/clock")
        self.totals = Folded(self.spark, f"{r}/totals", TOTAL_SCHEMA, _add_totals)
        self.seen = SeenPositions(self.spark, f"{r}/seen")
        self.checkpoint = f"{r}/_checkpoint"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        for_batch(batch)
        stamped = self.clock.stamp(self.seen.unseen(batch, batch_id), batch_id).select(
            "partition", "offset", "event_ms", "num").persist()
        try:
            self.totals.write(win.window_counts(stamped, "event_ms", self.seconds, "num"), batch_id)
            self.clock.commit(stamped, batch_id)
            self.seen.add(stamped, batch_id)
        finally:
            stamped.unpersist()
        if (batch_id + 1) % self.save_every == 0:
            self.totals.save(batch_id)
            self.seen.table.save(batch_id)

    def start(self, rows: DataFrame) -> StreamingQuery:
        return (rows.writeStream.foreachBatch(self.process_batch)
                .option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start())

    def counts(self) -> DataFrame:
        """Final counts: every record once, every window closed."""
        return self.totals.read()
