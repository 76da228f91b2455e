"""Materialized state of the replicated stores, as folds over changes.

Three merge rules, deliberately different:

* **wide rows** (:func:`wide_state`): every change writes each column of its
  image; per (row key, column) the last write wins; a delete only adds
  ``DELETE_FLAG``; nothing is ever removed and the flag is never cleared.
* **documents** (:func:`doc_state`): an insert *replaces* the document with
  its body (dropping an earlier delete flag); updates and deletes merge their
  bodies field by field; an update of a never-inserted document is refused.
* **keyed upsert** (:func:`keyed_upsert`): typed rows upserted under a key where
  null values never overwrite.

Each fold is one ``groupBy(key, column).agg(max_by(value, order))``: Spark
aggregates partially before the shuffle, so a key holding a large share of the
log reduces to one row per column and task before it is exchanged.  The folds
are idempotent (a redelivered copy has the same position and value) and
associative (a saved fold plus later changes equals the whole fold), which is
what makes micro-batch replay and compaction safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.text import DELETE_FLAG
from tributary.operators import cdc
from tributary.operators.scan import DEFAULT_CHUNK, offset_chunk, running_last, running_max
from tributary.operators.windows import window_start


def cells(changes: DataFrame) -> DataFrame:
    """One row per column a change writes: ``row_key, col, val, partition, offset``."""
    written = cdc.written_cells(F.col("image"), F.col("op_type"))
    return changes.select("row_key", "partition", "offset", F.explode(written).alias("col", "val"))


def fold_cells(cell_rows: DataFrame) -> DataFrame:
    """Last write per (row_key, col) with the position of that write."""
    order = F.struct("offset", "partition")
    won = F.max_by(F.struct("val", "partition", "offset"), order).alias("w")
    return cell_rows.groupBy("row_key", "col").agg(won).select(
        "row_key", "col", F.col("w.val").alias("val"),
        F.col("w.partition").alias("last_partition"), F.col("w.offset").alias("last_offset"))


def fold_cell_writes(cell_rows: DataFrame) -> DataFrame:
    """The fold of :func:`fold_cells` in the columns of the writes, so that it folds again."""
    return fold_cells(cell_rows).withColumnsRenamed({"last_partition": "partition", "last_offset": "offset"})


def wide_state(changes: DataFrame) -> DataFrame:
    """The wide-row table: one row per (row_key, col) with its last value."""
    return fold_cells(cells(changes)).select("row_key", "col", "val")


def wide_state_positioned(changes: DataFrame) -> DataFrame:
    """Wide-row table that keeps, per cell, the position of its winning write."""
    return fold_cells(cells(changes))


def compact(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Fold new changes onto a positioned snapshot; equals folding the whole log."""
    saved = snapshot.select("row_key", "col", "val",
                            F.col("last_partition").alias("partition"),
                            F.col("last_offset").alias("offset"))
    return fold_cells(saved.unionByName(cells(changes).select(saved.columns)))


def is_deleted(changes: DataFrame) -> DataFrame:
    """Live or deleted status of each row key from its last valid change."""
    order = F.struct("offset", "partition")
    last = F.max_by(F.struct("op_type", "offset"), order).alias("l")
    return changes.groupBy("row_key").agg(last).select(
        "row_key", F.col("l.op_type").alias("last_op"), F.col("l.offset").alias("last_offset"),
        (F.col("l.op_type") == "D").alias("is_deleted"))


# --------------------------------------------------------------------------
# Documents


def document_missing(actions: DataFrame, prior_inserts: DataFrame | None = None,
                     chunk_width: int = DEFAULT_CHUNK) -> DataFrame:
    """Updates and deletes of documents with no earlier insert.

    "Has this document been inserted yet" is a running maximum per document in
    (offset, partition) order, computed by the chunked scan, so a document
    holding a large share of the log is still spread over many tasks.
    ``prior_inserts`` (``doc_id`` rows) are documents inserted before these
    actions, e.g. in earlier micro-batches.
    """
    flagged = actions.select("partition", "offset", "doc_id", "op_type",
                             (F.col("op_type") == "I").cast("int").alias("_is_insert"))
    seen = running_max(flagged, ["doc_id"], ["offset", "partition"], "_is_insert", "_inserted",
                       offset_chunk("offset", chunk_width))
    result = seen.where(F.col("op_type").isin("U", "D") & (F.col("_inserted") == 0))
    if prior_inserts is not None:
        result = result.join(prior_inserts.select("doc_id").distinct(), "doc_id", "left_anti")
    return result.select("partition", "offset", "doc_id", "op_type",
                         F.lit("document_missing").alias("reason"))


def first_inserts(inserts: DataFrame) -> DataFrame:
    """Position of each document's first insert: ``doc_id, partition, offset``; folds again."""
    first = F.min(F.struct("offset", "partition")).alias("_first")
    return inserts.groupBy("doc_id").agg(first).select("doc_id", "_first.partition", "_first.offset")


def never_inserted(requests: DataFrame, inserts: DataFrame) -> DataFrame:
    """Those of ``requests`` before which their document has no insert.

    ``inserts`` holds each document's first insert (:func:`first_inserts`).  Positions
    decide, so it doesn't matter in which order the two arrived.
    """
    first = inserts.select(F.col("doc_id").alias("_doc"), F.struct("offset", "partition").alias("_first"))
    late = F.col("_first").isNull() | (F.col("_first") > F.struct("offset", "partition"))
    return requests.join(first, F.col("doc_id") == F.col("_doc"), "left").where(late).drop("_doc", "_first")


def doc_writes(actions: DataFrame, fields: str | Sequence[str] = cdc.DEFAULT_INDEX_FIELDS) -> DataFrame:
    """Field writes of index requests, with an insert's replacement made explicit.

    An insert writes every listed field and *removes* every other field a
    document can hold (the delete flag): a removal is a write of null.  So the
    document fold is the same last-write-wins fold as the wide rows.
    """
    names = cdc.split_fields(fields)
    universe = [*names, DELETE_FLAG]
    rows = cdc.body_rows(actions)
    removed = [n for n in universe if n not in names]
    if not removed:
        return rows
    inserts = actions.where(F.col("op_type") == "I")
    removals = inserts.select(
        "partition", "offset", "doc_id", "op_type",
        F.explode(F.array(*[F.lit(n) for n in removed])).alias("field"),
        F.lit(None).cast("string").alias("value"))
    return rows.unionByName(removals)


def doc_state(actions: DataFrame, fields: str | Sequence[str] = cdc.DEFAULT_INDEX_FIELDS) -> DataFrame:
    """Documents at the end: one row per (doc_id, field) of every existing document.

    A document exists once it has been inserted.  Updates before the first
    insert are refused (see :func:`document_missing`); the insert overwrites
    every field they could have written, so the fold needs no lookup.
    """
    return doc_state_from_writes(doc_writes(actions, fields))


def fold_doc_writes(writes: DataFrame) -> DataFrame:
    """Last write per (doc_id, field), in the shape of the writes themselves.

    Removals (null values) are kept, and ``op_type`` is ``I`` when any insert
    wrote the field, so a saved fold plus later writes folds to the same state.
    """
    order = F.struct("offset", "partition")
    folded = writes.groupBy("doc_id", "field").agg(
        F.max_by(F.struct("value", "partition", "offset"), order).alias("w"),
        F.max((F.col("op_type") == "I").cast("int")).alias("_inserted"))
    return folded.select(
        F.col("w.partition").alias("partition"), F.col("w.offset").alias("offset"), "doc_id",
        F.when(F.col("_inserted") == 1, "I").otherwise("U").alias("op_type"),
        "field", F.col("w.value").alias("value"))


def doc_state_from_writes(writes: DataFrame) -> DataFrame:
    """Fold field writes (see :func:`doc_writes`) into the existing documents."""
    return existing_documents(fold_doc_writes(writes))


def existing_documents(folded: DataFrame) -> DataFrame:
    """Fields of the documents that exist, from folded field writes."""
    # At most one row per document field here, so this window is small per key.
    exists = F.max((F.col("op_type") == "I").cast("int")).over(Window.partitionBy("doc_id"))
    return (folded.withColumn("_exists", exists)
            .where((F.col("_exists") == 1) & F.col("value").isNotNull())
            .select("doc_id", "field", "value"))


# --------------------------------------------------------------------------
# Running views: the row as of each change, the flat object carried in a window


def _as_of(events: DataFrame, writes: DataFrame, group: Sequence[str],
           chunk_width: int) -> DataFrame:
    """For each event row, the last write of its (group, field) at or before it.

    ``events``: ``*group, partition, offset`` (one row per change).
    ``writes``: ``*group, field, value, partition, offset``.
    Returns ``*group, partition, offset, field, value`` for every field already
    written in the group at the event, with the value of its latest write.

    Events are paired with fields through ``(group, offset chunk)``: the fields
    active in each chunk come from a join of two small tables (chunks of a group,
    fields of a group), so every join key -- even of a group holding a large
    share of the log -- is bounded by the chunk width.
    """
    chunk = offset_chunk("offset", chunk_width)
    ev = events.withColumn("_chunk", chunk)
    first = writes.groupBy(*group, "field").agg(
        F.min(F.struct("offset", "partition")).alias("_first"), F.min(chunk).alias("_first_chunk"))
    chunks = ev.select(*group, "_chunk").distinct()
    active = chunks.join(first, list(group)).where(F.col("_first_chunk") <= F.col("_chunk"))
    pairs = (ev.join(active, [*group, "_chunk"])
             .where(F.col("_first") <= F.struct("offset", "partition"))
             .select(*group, "field", "partition", "offset",
                     F.lit(1).alias("_kind"), F.lit(None).alias("_w")))
    w = writes.select(*group, "field", "partition", "offset", F.lit(0).alias("_kind"),
                      F.struct(F.col("value").alias("v")).alias("_w"))
    both = w.unionByName(pairs.withColumn("_w", F.lit(None).cast(w.schema["_w"].dataType)))
    scanned = running_last(both, [*group, "field"], ["offset", "partition", "_kind"], "_w", "_at",
                           offset_chunk("offset", chunk_width))
    return scanned.where(F.col("_kind") == 1).select(
        *group, "partition", "offset", "field", F.col("_at.v").alias("value"))


def lookup_enrich(changes: DataFrame, chunk_width: int = DEFAULT_CHUNK) -> DataFrame:
    """Each change with the whole wide row of its key as of that change.

    Rows: ``partition, offset, field, value`` -- the row's cells after applying
    every change up to and including this one, plus the lineage fields
    ``op_topic, op_key, op_offset, op_partition, op_time``, which replace same-named cells.
    """
    writes = cells(changes).where(~F.col("col").isin(*cdc.LINEAGE_FIELDS)).select(
        "row_key", F.col("col").alias("field"), F.col("val").alias("value"), "partition", "offset")
    events = changes.select("row_key", "partition", "offset")
    row = _as_of(events, writes, ["row_key"], chunk_width).select("partition", "offset", "field", "value")
    lineage = changes.select("partition", "offset",
                             F.explode(cdc.lineage_map()).alias("field", "value"))
    return row.unionByName(lineage)


def flatten_carry(changes: DataFrame, window_seconds: int = 20,
                  chunk_width: int = DEFAULT_CHUNK) -> DataFrame:
    """The flat feed with one object reused per (log partition, window).

    Changes of a partition's tumbling window are applied in offset order to
    one object that starts empty; each change's output is the object right
    after its own write, so fields (and the delete flag) of earlier changes of
    the window carry into later ones.  Rows: ``partition, offset, field, value``
    without ``op_time``.
    """
    win = changes.withColumn("_win", window_start(F.col("timestamp"), window_seconds))
    # Every change writes all lineage fields anew, so only the other cells are carried.
    cells_only = F.map_filter(cdc.written_cells(F.col("image"), F.col("op_type")), lambda k, _v: ~k.isin(*cdc.LINEAGE_FIELDS))
    writes = win.select("_win", "partition", "offset", F.explode(cells_only).alias("field", "value"))
    events = win.select("_win", "partition", "offset")
    # group is (partition, window); "partition" is also part of the order key.
    writes = writes.withColumn("_p", F.col("partition"))
    events = events.withColumn("_p", F.col("partition"))
    out = _as_of(events, writes, ["_p", "_win"], chunk_width).select("partition", "offset", "field", "value")
    return out.unionByName(changes.select(
        "partition", "offset", F.explode(cdc.lineage_map(include_time=False)).alias("field", "value")))


def cell_history(changes: DataFrame, chunk_width: int = DEFAULT_CHUNK) -> DataFrame:
    """Every period in which a cell held one value, with the changes that began and ended it.

    A period is an unbroken run of equal writes of one (row key, column).  Rows:
    ``row_key, col, from_partition, from_offset, val, from_ts, to_partition, to_offset,
    to_ts``; the ``to`` columns are null for the current period, and times are the
    changes' ``op_ts``.  Copies of a change write the same value, so they end no period.
    """
    chunk, cell = offset_chunk("offset", chunk_width), ["row_key", "col"]
    writes = changes.select("row_key", "partition", "offset", "op_ts", F.explode(
        cdc.written_cells(F.col("image"), F.col("op_type"))).alias("col", "val"))
    writes = running_last(writes.withColumn("_val", F.struct("val")), cell, ["offset", "partition"], "_val", "_before",
                          chunk, inclusive=False)
    begins = writes.where(F.col("_before").isNull() | ~F.col("_before.val").eqNullSafe(F.col("val"))).drop("_val", "_before")
    # The next period's first write is the last one before this in reverse order.
    begins = (begins.withColumn("_at", F.struct("partition", "offset", "op_ts"))
              .withColumn("_back", -F.col("offset")).withColumn("_back_partition", -F.col("partition")))
    periods = running_last(begins, cell, ["_back", "_back_partition"], "_at", "_next", -chunk, inclusive=False)
    return periods.select(
        *cell, F.col("partition").alias("from_partition"), F.col("offset").alias("from_offset"), "val", F.col("op_ts").alias("from_ts"),
        F.col("_next.partition").alias("to_partition"), F.col("_next.offset").alias("to_offset"), F.col("_next.op_ts").alias("to_ts"))


# --------------------------------------------------------------------------
# Keyed upsert of typed rows


def keyed_upsert(rows: DataFrame, key: str, columns: Sequence[str],
                 order: Sequence[str] = ("offset", "partition")) -> DataFrame:
    """Upsert rows under ``key``: per column, the last non-null value wins.

    Nulls never overwrite, so a column is null only when every row of the key
    has it null.  Rows with a null key are skipped.
    """
    ordering = F.struct(*order)
    aggs = [F.max_by(c, F.when(F.col(c).isNotNull(), ordering)).alias(c) for c in columns if c != key]
    keyed = rows.where(F.col(key).isNotNull())
    out = keyed.groupBy(key).agg(*aggs)
    return out.select(*[c for c in columns])


def upsert_writes(rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """The non-null values that rows write under ``key``, each as ``(offset, partition, value)``."""
    written = [F.when(F.col(c).isNotNull(), F.struct("offset", "partition", F.col(c).alias("value"))).alias(c)
               for c in columns if c != key]
    return rows.where(F.col(key).isNotNull()).select(key, *written)


def fold_upserts(writes: DataFrame) -> DataFrame:
    """Last write per key (the first column) and column, in the shape of the writes themselves.

    The position leads each struct, so the greatest struct is the last value that isn't null.
    """
    key, *columns = writes.columns
    return writes.groupBy(key).agg(*[F.max(c).alias(c) for c in columns])


def upserted_rows(folded: DataFrame) -> DataFrame:
    """Plain rows of a folded upsert table."""
    key, *columns = folded.columns
    return folded.select(key, *[F.col(f"{c}.value").alias(c) for c in columns])
