"""Mixing of sources to target weights, whole documents at a time.

Every document gets a hash-random key.  Within a source, key ranges and then the
keys inside each range order the documents; running sums of their word counts are
prefix sums over the range totals plus sums inside one range.  So a source that
holds most of the corpus is spread over many tasks.  The source is passed over as
often as its target allows, and the last pass is cut at the budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.text import of_columns

#: Key ranges per source.
KEY_RANGES = 1 << 14


def word_count(text: str | Column) -> Column:
    """Number of runs between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Adds ``target`` to one row per source with ``source`` and ``source_size``.

    Sources in code point order, null last, take ``weights`` in turn and divide
    ``share`` times all words.  No target exceeds ``most`` times its source; what is
    cut off is divided again by weight among the others.
    """
    listed = F.array(*[F.lit(float(w)) for w in weights])
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # Sources reach their limit in the order of limit / weight.  With all sources
    # before one at their limits, the level is the target per weight of the others.
    # It rises until the limits that hold are all counted, and falls after that.
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    return (sizes
            .withColumn("weight", F.element_at(listed, (F.row_number().over(by_name) - 1) % len(weights) + 1))
            .withColumn("limit", most * F.col("source_size"))
            .withColumn("ratio", F.col("limit") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least("limit", F.col("level") * F.col("weight")))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                seed: int = 17) -> DataFrame:
    """How often each document is taken so that sources meet their target sizes.

    Reads ``doc_id``, ``text`` and ``source``; returns one row per input row:
    ``doc_id, source, size`` (words), ``source_size``, ``target`` (words the source
    shall give), ``times`` and ``taken`` (``size * times``).  A document is taken in
    the last pass if the budget reaches its middle, so a source misses its target
    by half a document at most.  Null is a source of its own.  Documents without
    words are taken once per whole pass.  The same rows give the same mix.
    """
    rows = of_columns(docs, "doc_id", "text", "source").select(
        "doc_id", "source", word_count("text").alias("size"),
        F.xxhash64("doc_id", F.lit(seed)).alias("key"))
    rows = rows.withColumn("range", F.shiftrightunsigned("key", 64 - KEY_RANGES.bit_length() + 1))
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(before), F.lit(0)))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, share, most)
    plan = starts.join(targets, starts["source"].eqNullSafe(targets["source"])).select(
        starts["source"].alias("of"), F.col("range").alias("of_range"), "range_start", "source_size", "target")
    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    return (rows.withColumn("ahead", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("of_range")))
            .withColumn("passes", passes)
            .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
            .withColumn("times", (F.col("passes") + F.when(
                F.col("range_start") + F.col("ahead") + F.col("size") / 2 < F.col("rest"), 1).otherwise(0)).cast("int"))
            .select("doc_id", "source", "size", "source_size", "target", "times",
                    (F.col("size") * F.col("times")).alias("taken")))
