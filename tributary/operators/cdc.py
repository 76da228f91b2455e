"""Change-data-capture messages: decode, validate and shape them.

A change message is a JSON envelope ``{table, op_type, op_ts, current_ts, pos,
before, after}`` whose images are flat string maps.  The *image* of a change is
``before`` for a delete (``D``) and ``after`` for an insert or update (``I``,
``U``).  Maps keep the three states of a column apart: absent (leave it),
present but blank (write ``\\N``) and present with a value.

Records that cannot be applied are not errors: each gets the first reason that
holds, in this order, and goes to a reject table.

``tombstone``      the value is null
``malformed``      the value is not one JSON object (syntax, truncation, a
                   repeated field name anywhere, invalid UTF-8)
``unknown_op``     ``op_type`` is absent, null or not exactly ``I``, ``U``, ``D``
``missing_image``  the image is absent, null or not an object
``missing_key``    a key column is absent from the image, null or empty

Changes are ordered by ``(offset, partition)``: offsets rise with arrival in a
partition and a key lives in one partition, so this is each key's arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.json import braced_object, has_bare_number, mark_numbers, parse_whole, read_whole, unmark_numbers
from tributary.functions.plan import evaluate_once
from tributary.functions.text import DELETE_FLAG, NULL_SENTINEL, null_sentinel
from tributary.schemas import ENVELOPE, POSITION

#: Default primary key columns of the replicated table.
DEFAULT_KEYS = "seq_no"
#: Default index and allow-listed document fields.
DEFAULT_INDEX = "test_index"
DEFAULT_INDEX_FIELDS = "seq_no,is_hit,is_hit2"
#: Lineage fields that every flat change carries, in output order.
LINEAGE_FIELDS = ["op_topic", "op_key", "op_offset", "op_partition", "op_time"]
OPS = ["I", "U", "D"]
#: Reject reasons in the order they are tested.
REASONS = ["tombstone", "malformed", "unknown_op", "missing_image", "missing_key"]


def split_fields(spec: str | Sequence[str]) -> list[str]:
    """A comma-separated list of column names; names are not trimmed."""
    return list(spec.split(",")) if isinstance(spec, str) else list(spec)


def order_key() -> Column:
    """Total order of changes: ``(offset, partition)``."""
    return F.struct("offset", "partition")


def image_of(op_type: Column, before: Column, after: Column) -> Column:
    """The row image a change carries: ``before`` for deletes, else ``after``."""
    return F.when(op_type == "D", before).otherwise(after)


def map_value(m: Column, name: str) -> Column:
    """Value of ``name`` in map ``m``; null when absent (never an error)."""
    return F.try_element_at(m, F.lit(name))


def row_key(image: Column, keys: str | Sequence[str] = DEFAULT_KEYS) -> Column:
    """Join the image values of the key columns with ``_`` in list order.

    Values are raw: no trimming and no escaping, so ``(a_b, c)`` and
    ``(a, b_c)`` give the same key.  Null when any key column is absent or null.
    """
    names = split_fields(keys)
    parts = [map_value(image, n) for n in names]
    if len(parts) == 1:
        return parts[0]
    out = parts[0]
    for p in parts[1:]:
        out = F.concat(out, F.lit("_"), p)
    return out


def decode(log: DataFrame, keys: str | Sequence[str] = DEFAULT_KEYS, keep_raw: bool = False) -> DataFrame:
    """Decode change records into envelope columns, keeping log position and key.

    Output: ``topic, partition, offset, timestamp, key, table, op_type, op_ts,
    current_ts, pos, before, after, reason`` with ``key`` the log key as UTF-8
    and ``reason`` null for a valid change.  Unquoted numbers in images keep
    their literal text.  ``keep_raw=True`` also keeps the record's bytes as
    ``raw_key`` and ``raw_value`` (for writing rejects with their log columns).
    """
    raw = F.col("value")
    text = raw.cast("string")
    passed = ["topic", "partition", "offset", "timestamp", F.col("key").cast("string").alias("key")]
    if keep_raw:
        passed += [F.col("key").alias("raw_key"), F.col("value").alias("raw_value")]
    raws = ["raw_key", "raw_value"] if keep_raw else []
    # 1. Validate: one parse into a variant (syntax, truncation, repeated names), of
    #    which only the verdict is kept.
    shaped = F.coalesce(F.is_valid_utf8(raw) & braced_object(text), F.lit(False))
    judged = evaluate_once(log, [*passed, "value"],
                           _ok=F.when(shaped, read_whole(parse_whole(text), text)).otherwise(False),
                           _marked=F.coalesce(has_bare_number(text), F.lit(False)))
    # 2. Read the envelope of whole records, with every number marked as text so that
    #    it keeps its exact digits.
    marked = F.when(F.col("_marked"), mark_numbers(text)).otherwise(text)
    d = evaluate_once(judged, ["topic", "partition", "offset", "timestamp", "key", *raws, "_ok", "_marked"],
                      _tombstone=raw.isNull(), _env=F.when(F.col("_ok"), F.from_json(marked, ENVELOPE)))
    d = d.select(
        "topic", "partition", "offset", "timestamp", "key", *raws,
        *[unmark_numbers(F.col(f"_env.{f.name}"), f.dataType, F.col("_marked")).alias(f.name) for f in ENVELOPE.fields],
        "_tombstone", "_ok",
    )
    image = image_of(F.col("op_type"), F.col("before"), F.col("after"))
    key_names = split_fields(keys)
    key_missing = None
    for n in key_names:
        v = map_value(image, n)
        miss = v.isNull() | (v == "")
        key_missing = miss if key_missing is None else key_missing | miss
    reason = (F.when(F.col("_tombstone"), F.lit("tombstone"))
              .when(~F.col("_ok"), F.lit("malformed"))
              .when(F.col("op_type").isNull() | ~F.col("op_type").isin(*OPS), F.lit("unknown_op"))
              .when(image.isNull(), F.lit("missing_image"))
              .when(key_missing, F.lit("missing_key")))
    return d.withColumn("reason", reason).drop("_tombstone", "_ok")


def rejects(decoded: DataFrame) -> DataFrame:
    """Records that cannot be applied, each with its first failing reason."""
    return decoded.where(F.col("reason").isNotNull())


def valid_changes(decoded: DataFrame, keys: str | Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Applicable changes with their ``image`` and ``row_key`` added."""
    image = image_of(F.col("op_type"), F.col("before"), F.col("after"))
    return (decoded.where(F.col("reason").isNull())
            .withColumn("image", image)
            .withColumn("row_key", row_key(F.col("image"), keys)))


def keyed_records(decoded: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Records that pass every check except the key check, with their ``row_key``.

    Used to build row keys from other key lists: the row key is null when a
    listed column is absent or null.
    """
    image = image_of(F.col("op_type"), F.col("before"), F.col("after"))
    usable = F.col("reason").isNull() | (F.col("reason") == "missing_key")
    return (decoded.where(usable)
            .withColumn("image", image)
            .withColumn("row_key", row_key(F.col("image"), keys)))


# --------------------------------------------------------------------------
# Row cells and flat objects


def written_cells(image: Column, op_type: Column) -> Column:
    """The map a change writes to its wide row.

    Every image column with blanks as ``\\N``; a delete also writes
    ``DELETE_FLAG = true`` (replacing an image column of that name).
    """
    cleaned = F.transform_values(image, lambda _k, v: null_sentinel(v))
    without_flag = F.map_filter(cleaned, lambda k, _v: k != F.lit(DELETE_FLAG))
    flagged = F.map_concat(without_flag, F.create_map(F.lit(DELETE_FLAG), F.lit("true")))
    return F.when(op_type == "D", flagged).otherwise(cleaned)


def lineage_map(clock: Column | None = None, include_time: bool = True) -> Column:
    """Lineage fields of a change as a string map (``op_key`` may be null)."""
    pairs = [
        F.lit("op_topic"), F.col("topic"),
        F.lit("op_key"), F.col("key"),
        F.lit("op_offset"), F.col("offset").cast("string"),
        F.lit("op_partition"), F.col("partition").cast("string"),
    ]
    if include_time:
        now = clock if clock is not None else F.current_timestamp()
        pairs += [F.lit("op_time"), F.date_format(now, "yyyy-MM-dd HH:mm:ss")]
    return F.create_map(*pairs)


def flat_object(cells: Column, clock: Column | None = None, include_time: bool = True) -> Column:
    """Written cells followed by lineage fields, which replace same-named cells."""
    kept = F.map_filter(cells, lambda k, _v: ~k.isin(*LINEAGE_FIELDS))
    return F.map_concat(kept, lineage_map(clock, include_time))


def flatten(changes: DataFrame, clock: Column | None = None) -> DataFrame:
    """One flat object per valid change: ``partition, offset, key, object, json``.

    ``object`` is the string map and ``json`` its JSON text (op_time included).
    Changes are independent of each other.
    """
    obj = flat_object(written_cells(F.col("image"), F.col("op_type")), clock)
    return changes.select("topic", "partition", "offset", "key", "row_key",
                          obj.alias("object")).withColumn("json", F.to_json("object"))


def in_key_order(records: DataFrame) -> DataFrame:
    """Feed records laid out for a keyed log: each key's records in source order.

    Range partitioning on (key, source offset, source partition) keeps every
    key's records in order across and within output files, and splits a key
    that holds a large share of the feed over several tasks instead of one.
    """
    order = ["key", "src_offset", "src_partition"]
    return records.repartitionByRange(*order).sortWithinPartitions(*order)


# --------------------------------------------------------------------------
# Search-index requests


def doc_body(image: Column, op_type: Column, fields: str | Sequence[str] = DEFAULT_INDEX_FIELDS) -> Column:
    """Body of an index request over allow-listed fields, as an array of (field, value).

    Insert: every listed field, absent or blank as ``\\N``.  Update: only the
    listed fields present in the image, blank as ``\\N``.  Delete: only
    ``DELETE_FLAG = true``.
    """
    names = split_fields(fields)
    if not names or names == [""]:
        raise ValueError("the index field list is empty")
    entries = F.array(*[
        F.struct(F.lit(n).alias("field"), null_sentinel(map_value(image, n)).alias("value"),
                 F.map_contains_key(image, F.lit(n)).alias("present"))
        for n in names])
    insert = F.transform(entries, lambda e: F.struct(e["field"].alias("field"), e["value"].alias("value")))
    update = F.transform(F.filter(entries, lambda e: e["present"]),
                         lambda e: F.struct(e["field"].alias("field"), e["value"].alias("value")))
    delete = F.array(F.struct(F.lit(DELETE_FLAG).alias("field"), F.lit("true").alias("value")))
    return F.when(op_type == "I", insert).when(op_type == "U", update).otherwise(delete)


def doc_actions(changes: DataFrame, index: str = DEFAULT_INDEX,
                fields: str | Sequence[str] = DEFAULT_INDEX_FIELDS) -> DataFrame:
    """Index request per valid change: ``index`` for inserts, ``update`` otherwise."""
    return changes.select(
        "topic", "partition", "offset", "op_type",
        F.lit(index).alias("index"),
        F.col("row_key").alias("doc_id"),
        F.when(F.col("op_type") == "I", "index").otherwise("update").alias("action"),
        doc_body(F.col("image"), F.col("op_type"), fields).alias("body"),
    )


def body_rows(actions: DataFrame) -> DataFrame:
    """One row per (request, body field)."""
    return actions.select("partition", "offset", "doc_id", "op_type",
                          F.explode("body").alias("e")).select(
        "partition", "offset", "doc_id", "op_type",
        F.col("e.field").alias("field"), F.col("e.value").alias("value"))


def bulk_lines(actions: DataFrame) -> DataFrame:
    """Bulk NDJSON for an external search index: an action line then a source line.

    Inserts are ``index`` requests with the full body; updates and deletes are
    partial ``update`` requests (``{"doc": ...}``).  Lines are ordered by
    ``(offset, partition)`` through the ``seq`` column (0 action, 1 source).
    """
    meta = F.to_json(F.create_map(
        F.col("action"),
        F.create_map(F.lit("_index"), F.col("index"), F.lit("_id"), F.col("doc_id"))))
    body = F.map_from_entries("body")
    source = F.when(F.col("action") == "index", F.to_json(body)).otherwise(
        F.to_json(F.create_map(F.lit("doc"), body)))
    return actions.select(
        "partition", "offset",
        F.array(F.struct(F.lit(0).alias("seq"), meta.alias("line")),
                F.struct(F.lit(1).alias("seq"), source.alias("line"))).alias("lines"),
    ).select("partition", "offset", F.explode("lines").alias("l")).select(
        "partition", "offset", F.col("l.seq").alias("seq"), F.col("l.line").alias("line"))


__all__ = [
    "DEFAULT_KEYS", "DEFAULT_INDEX", "DEFAULT_INDEX_FIELDS", "LINEAGE_FIELDS", "REASONS",
    "NULL_SENTINEL", "POSITION", "decode", "rejects", "valid_changes", "keyed_records",
    "row_key", "written_cells", "flat_object", "flatten", "doc_body", "doc_actions",
    "body_rows", "bulk_lines", "order_key", "split_fields", "in_key_order",
]
