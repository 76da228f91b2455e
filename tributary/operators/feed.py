"""Reading the published change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.json import braced_object, parse_whole, read_whole
from tributary.functions.plan import evaluate_once
from tributary.operators.scan import offset_chunk, running_count

ORIGIN = ("op_topic", "op_partition", "op_offset")


def distinct_changes(feed: DataFrame) -> DataFrame:
    """Each source change of a feed once: its origin and ``record``, the published object.

    A change is known by where it stood in its source, so copies that were delivered
    or published again fall together; the one of the lowest feed offset (then
    partition) counts.  Records that are not one flat JSON object of strings and nulls
    with a whole origin are left out.
    """
    text = F.col("value").cast("string")
    shaped = F.coalesce(F.is_valid_utf8("value") & braced_object(text), F.lit(False))
    parsed = evaluate_once(feed, ["partition", "offset", "value"], parsed=F.when(shaped, parse_whole(text)))
    parsed = parsed.filter(read_whole(F.col("parsed"), text))
    fields = F.map_values(F.try_variant_get("parsed", "$[0]", "map<string,variant>"))
    flat = F.forall(fields, lambda x: x.isNull() | F.schema_of_variant(x).isin("STRING", "VOID"))
    rows = evaluate_once(parsed, ["partition", "offset"], flat=flat,
                         record=F.try_variant_get("parsed", "$[0]", "map<string,string>"))
    origin = [F.try_element_at("record", F.lit(name)).alias(name) for name in ORIGIN]
    return (rows.filter("flat").select("partition", "offset", "record", *origin).dropna(subset=list(ORIGIN))
            .groupBy(*ORIGIN).agg(F.min_by("record", F.struct("offset", "partition")).alias("record")))


def published_records(feed: DataFrame) -> DataFrame:
    """The published feed as a consumer reads it, each record with its place.

    ``feed`` has ``key, value, src_partition, src_offset`` and the ``batch_id`` that
    published it; batches follow each other, and each is laid out by source offset.
    ``record`` holds the published fields but for the publishing time, and ``place`` is the
    record's place, from 1, among those of its key and source partition.
    """
    record = F.map_filter(F.from_json("value", "map<string,string>"), lambda name, _: name != "op_time")
    rows = feed.select("src_partition", "src_offset", "key", record.alias("record"), "batch_id")
    return running_count(rows, ["key", "src_partition"], ["src_offset"], "place", F.struct(
        "batch_id", offset_chunk("src_offset"))).select("src_partition", "src_offset", "key", "record", "place")
