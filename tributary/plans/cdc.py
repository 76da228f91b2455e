"""Batch jobs over a landed change log (topic ``test`` by default).

Each function takes ``(spark, data_dir)``, reads the tables it needs from the
folder, writes the outputs the job maintains into a fresh folder under the
session's checkpoint root, and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tributary.operators.feed import distinct_changes
from tributary.operators import cdc, state
from tributary.operators import windows as win
from tributary.plans.common import bounded_tasks, job, load, run_dir, write_json, write_parquet, write_text
from tributary.schemas import LOG_COLUMNS, POSITION
from tributary.sources.logs import distinct_positions, read_log
from tributary.session import table_path

TOPIC = "test"
OUTPUT_TOPIC = "my-topic"
TABLE = "test"
FAMILY = "info"
ROW_KEY_COLUMNS = "branch_code,seq_no"
HOT_KEYS = 20


def change_log(spark: SparkSession, data_dir: str, topic: str = TOPIC) -> DataFrame:
    """Records of one topic of the change log (the topic filter reaches the scan)."""
    return read_log(spark, table_path(data_dir, "change_log"), topic)


def decoded_changes(spark: SparkSession, data_dir: str, topic: str = TOPIC) -> DataFrame:
    """Decoded records, each position once."""
    return cdc.decode(distinct_positions(change_log(spark, data_dir, topic)))


def valid(spark: SparkSession, data_dir: str, topic: str = TOPIC) -> DataFrame:
    """Valid changes of a topic, redelivered copies included.

    Copies are exact (same position, same bytes), so they are removed where
    each job's output is narrowest (:func:`once`) instead of shuffling whole
    raw records; folds skip that step because they are idempotent.
    """
    return cdc.valid_changes(cdc.decode(change_log(spark, data_dir, topic)))


def once(df: DataFrame) -> DataFrame:
    """One row per log position of a single-topic result (drops redelivered copies)."""
    return df.dropDuplicates(["partition", "offset"])


#: What the running views read of a change.
RUNNING = ["topic", "partition", "offset", "timestamp", "key", "op_type", "row_key", "image"]


# -- decode and validate ---------------------------------------------------

@job
def cdc_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded envelope columns and images of every distinct record, with its reject reason."""
    return decoded_changes(spark, data_dir)


@job
def cdc_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that cannot be applied, with one reason each; also written with their log columns."""
    rejected = once(cdc.rejects(cdc.decode(change_log(spark, data_dir), keep_raw=True))).select(
        F.col("raw_key").alias("key"), F.col("raw_value").alias("value"),
        "topic", "partition", "offset", "timestamp", "reason")
    written = write_parquet(rejected, f"{run_dir(spark, 'cdc_rejects')}/rejects")
    return written.select("topic", "partition", "offset", "reason")


@job
def cdc_row_key(spark: SparkSession, data_dir: str, keys: str = ROW_KEY_COLUMNS) -> DataFrame:
    """Row key of every keyable record from a configurable key-column list."""
    keyed = cdc.keyed_records(cdc.decode(change_log(spark, data_dir)), keys)
    return once(keyed.select("partition", "offset", "row_key"))


# -- per-change outputs ----------------------------------------------------

@job
def cdc_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat change feed: the JSON objects are written; rows are (change, field) without op_time."""
    flat = once(cdc.flatten(valid(spark, data_dir)).select("partition", "offset", "object", "json"))
    out = run_dir(spark, "cdc_flatten")
    written = write_parquet(flat, f"{out}/feed")
    return (written.select("partition", "offset", F.explode("object").alias("field", "value"))
            .where(F.col("field") != "op_time"))


@job
def cdc_flatten_carry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat feed with one object reused per partition and 20-second window."""
    out = run_dir(spark, "cdc_flatten_carry")
    with bounded_tasks(spark, change_log(spark, data_dir).count()):
        changes = write_parquet(once(valid(spark, data_dir).select(*RUNNING)), f"{out}/changes")
    return state.flatten_carry(changes, window_seconds=20)


@job
def cdc_doc_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search-index request per valid change."""
    return once(cdc.doc_actions(valid(spark, data_dir)).select("partition", "offset", "index", "doc_id", "action"))


@job
def cdc_doc_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body fields of every index request."""
    return cdc.body_rows(once(cdc.doc_actions(valid(spark, data_dir)))).select("partition", "offset", "field", "value")


@job
def cdc_bulk_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index requests as bulk NDJSON files, in log order within each output file."""
    lines = cdc.bulk_lines(once(cdc.doc_actions(valid(spark, data_dir))))
    out = f"{run_dir(spark, 'cdc_bulk_export')}/bulk"
    ordered = lines.repartitionByRange("offset", "partition").sortWithinPartitions("offset", "partition", "seq")
    write_text(ordered.select("line"), out)
    return lines


@job
def keyed_log_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat feed as keyed records of the output topic (key = the object's seq_no)."""
    flat = once(cdc.flatten(valid(spark, data_dir)))
    records = flat.select(
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
        F.lit(OUTPUT_TOPIC).alias("topic"),
        cdc.row_key(F.col("object"), cdc.DEFAULT_KEYS).alias("key"),
        F.col("json").alias("value"))
    out = f"{run_dir(spark, 'keyed_log_sink')}/{OUTPUT_TOPIC}"
    return write_parquet(cdc.in_key_order(records), out)


@job
def window_collect_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid changes per log partition and 20-second window; batch sizes are logged."""
    batches = win.collect_keyed(once(valid(spark, data_dir).select("partition", "offset", "timestamp")), seconds=20)
    write_json(batches.select("partition", "window_start", "n"), f"{run_dir(spark, 'window_collect_keyed')}/sizes")
    return batches


# -- state -----------------------------------------------------------------

@job
def cdc_wide_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide-row table (table ``test``, family ``info``), written and returned."""
    table = state.wide_state(valid(spark, data_dir))
    return write_parquet(table, f"{run_dir(spark, 'cdc_wide_state')}/{TABLE}/{FAMILY}")


@job
def cdc_is_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live or deleted status per row key from its last change."""
    return state.is_deleted(valid(spark, data_dir))


@job
def cdc_document_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates and deletes of documents never inserted before them."""
    actions = once(cdc.doc_actions(valid(spark, data_dir)).select("partition", "offset", "doc_id", "op_type"))
    return state.document_missing(actions)


@job
def cdc_doc_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of ``test_index`` at the end; orphan updates are written as rejects."""
    # The requests feed two outputs; keep them (spilling to disk) instead of decoding twice.
    actions = once(cdc.doc_actions(valid(spark, data_dir))).persist()
    out = run_dir(spark, "cdc_doc_state")
    write_parquet(state.document_missing(actions), f"{out}/rejects")
    docs = write_parquet(state.doc_state(actions), f"{out}/{cdc.DEFAULT_INDEX}")
    actions.unpersist()
    return docs


@job
def cdc_lookup_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each change with its key's whole row as of that change, plus lineage; returned without op_time."""
    out = run_dir(spark, "cdc_lookup_enrich")
    with bounded_tasks(spark, change_log(spark, data_dir).count()):
        changes = write_parquet(once(valid(spark, data_dir).select(*RUNNING)), f"{out}/changes")
        return write_parquet(state.lookup_enrich(changes), f"{out}/enriched").where("field != 'op_time'")


def _first_part(changes: DataFrame, log: DataFrame) -> DataFrame:
    """Per partition, changes at or below half the partition's largest offset."""
    cuts = log.groupBy("partition").agg(F.floor(F.max("offset") / 2).alias("_cut"))
    return changes.join(F.broadcast(cuts), "partition")


@job
def cdc_wide_state_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the first half of each partition, save it, then fold the rest onto the snapshot."""
    log = change_log(spark, data_dir)
    changes = cdc.valid_changes(cdc.decode(log))
    marked = _first_part(changes, log)
    out = run_dir(spark, "cdc_wide_state_compact")
    first = marked.where(F.col("offset") <= F.col("_cut")).drop("_cut")
    rest = marked.where(F.col("offset") > F.col("_cut")).drop("_cut")
    snapshot = write_parquet(state.wide_state_positioned(first), f"{out}/snapshot-0")
    return write_parquet(state.compact(snapshot, rest), f"{out}/snapshot-1")


@job
def cdc_wide_state_at_commit(spark: SparkSession, data_dir: str, group: str = "test") -> DataFrame:
    """Wide-row state a consumer group holds at its current committed positions."""
    from tributary.sources.logs import committed_starts
    offsets = load(spark, data_dir, "consumer_offsets")
    commits = committed_starts(offsets, group, TOPIC)
    changes = valid(spark, data_dir)
    upto = changes.join(F.broadcast(commits), "partition", "inner").where(F.col("offset") < F.col("start"))
    return state.wide_state(upto.drop("start"))


@job
def job_cdc_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of the wide-row table: every value each cell has held, and from when to when."""
    with bounded_tasks(spark, change_log(spark, data_dir).count()):
        return write_parquet(state.cell_history(valid(spark, data_dir)), f"{run_dir(spark, 'job_cdc_history')}/{TABLE}/history")


# -- monitoring -----------------------------------------------------------

def _hour(ts) -> F.Column:
    return F.date_trunc("hour", ts)


@job
def cdc_hot_keys(spark: SparkSession, data_dir: str, top: int = HOT_KEYS) -> DataFrame:
    """The row keys with the most valid changes (ties by key), ranked."""
    keys = once(valid(spark, data_dir).select("partition", "offset", "row_key"))
    counts = keys.groupBy("row_key").agg(F.count("*").alias("changes"))
    ranked = counts.orderBy(F.col("changes").desc(), F.col("row_key").asc()).limit(top)
    w = Window.orderBy(F.col("changes").desc(), F.col("row_key").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "row_key", "changes")


@job
def cdc_hot_keys_approx(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    """Heavy-hitter row keys: share of all valid changes at least ``threshold``.

    Bounded memory: per-task Misra-Gries summaries find a provably small
    candidate set, which is recounted exactly (see :mod:`tributary.operators.heavy`).
    """
    from tributary.operators.heavy import heavy_hitters
    keys = write_parquet(once(valid(spark, data_dir).select("partition", "offset", "row_key")).select("row_key"),
                         f"{run_dir(spark, 'cdc_hot_keys_approx')}/keys")
    return heavy_hitters(keys, "row_key", threshold)


@job
def cdc_op_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour and operation: valid changes and distinct keys touched."""
    changes = once(valid(spark, data_dir).select("partition", "offset", "timestamp", "op_type", "row_key"))
    return changes.groupBy(_hour(F.col("timestamp")).alias("hour_start"), "op_type").agg(
        F.count("*").alias("changes"), F.count_distinct("row_key").alias("keys"))


@job
def cdc_changed_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct row keys changed per UTC hour (mergeable HLL sketches)."""
    changes = valid(spark, data_dir)
    sketches = changes.groupBy(_hour(F.col("timestamp")).alias("hour_start")).agg(
        F.hll_sketch_agg("row_key", 14).alias("sketch"))
    return sketches.select("hour_start", F.hll_sketch_estimate("sketch").cast("double").alias("approx_keys"))


@job
def cdc_commit_lag_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour: count and approximate p50/p99 of log time minus source commit time."""
    changes = once(valid(spark, data_dir).select("partition", "offset", "timestamp", "op_ts"))
    op_ts = F.try_to_timestamp(F.col("op_ts"), F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS"))
    lag = ((F.unix_micros("timestamp") - F.unix_micros(op_ts)) / F.lit(1000.0)).alias("lag_ms")
    lags = changes.where(op_ts.isNotNull()).select(_hour(F.col("timestamp")).alias("hour_start"), lag)
    q = F.percentile_approx("lag_ms", [0.5, 0.99], 100000)
    return lags.groupBy("hour_start").agg(F.count("*").alias("n"), q.alias("q")).select(
        "hour_start", "n", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p99"))


# -- per-change image views ---------------------------------------------------

@job
def cdc_row_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """The row image each valid change carries (``before`` for deletes), one row per column, raw."""
    changes = once(valid(spark, data_dir).select("partition", "offset", "op_type", "image"))
    return changes.select("partition", "offset", "op_type", F.explode("image").alias("col", "value"))


@job
def cdc_null_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change's image with blank values replaced by ``\\N``."""
    from tributary.functions.text import sentinel_map
    changes = once(valid(spark, data_dir).select("partition", "offset", "image"))
    return changes.select("partition", "offset", F.explode(sentinel_map(F.col("image"))).alias("col", "value"))


@job
def cdc_soft_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cells each change writes: its cleaned image, plus ``DELETE_FLAG = true`` for deletes."""
    changes = once(valid(spark, data_dir).select("partition", "offset", "op_type", "image"))
    return changes.select("partition", "offset", "op_type",
                          F.explode(cdc.written_cells(F.col("image"), F.col("op_type"))).alias("col", "value"))


# -- added views ----------------------------------------------------------------

@job
def cdc_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour of the log time and reason: how many records could not be applied.

    Covers decode rejects and updates of never-inserted documents, each record
    once; an alert on producer faults reads this instead of the raw rejects.
    """
    decoded = cdc.decode(change_log(spark, data_dir))
    key = cdc.row_key(cdc.image_of(F.col("op_type"), F.col("before"), F.col("after")))
    # Decoded once into a narrow table, which all steps below read.
    rows = write_parquet(once(decoded.select("partition", "offset", "timestamp", "op_type", "reason", key.alias("doc_id"))),
                         f"{run_dir(spark, 'cdc_reject_summary')}/records")
    orphans = state.document_missing(rows.where("reason is null")).select("partition", "offset", "reason")
    orphans = orphans.join(rows.select("partition", "offset", "timestamp"), ["partition", "offset"])
    both = rows.where("reason is not null").select("timestamp", "reason").unionByName(orphans.select("timestamp", "reason"))
    return both.groupBy(_hour(F.col("timestamp")).alias("hour_start"), "reason").agg(F.count("*").alias("records"))


@job
def cdc_wide_state_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide-row table as a row reader returns it: one row per key with a column map.

    A row holds one entry per column, so the map is bounded by the row's width.
    """
    cells = state.wide_state(valid(spark, data_dir))
    return cells.groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("col", "val"))).alias("cells"),
        F.count("*").alias("n_cells"))


@job
def cdc_feed_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published change feed with each source change once."""
    return distinct_changes(load(spark, data_dir, "feed_log"))
