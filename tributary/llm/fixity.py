"""Fixity audit of archive replicas with Merkle trees over offset ranges.

Each record is a leaf.  A node of the first level covers a fixed range of offsets of
one archive, and each level above covers :data:`FANOUT` nodes.  Replicas are compared
from the root down, and only below nodes whose digests differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.text import of_columns
from tributary.plans.common import run_dir, write_parquet

FIRST_RANGE = 1 << 16
FANOUT = 16


def _digest(children: DataFrame, level: int) -> DataFrame:
    """Parents of ``(archive, at, digest)`` rows, where ``at`` orders siblings."""
    below = FIRST_RANGE if level == 1 else FANOUT
    listed = F.array_sort(F.collect_list(F.struct("at", "digest")))
    joined = F.array_join(F.transform(listed, lambda c: F.concat_ws(":", c["at"], c["digest"])), ",")
    return (children.groupBy("archive", F.floor(F.col("at") / below).alias("node"))
            .agg(F.sha2(joined, 256).alias("digest")).select("archive", F.col("node").alias("at"), "digest"))


def merkle_tree(records: DataFrame, folder: str, levels: int) -> list[DataFrame]:
    """Write the tree of every archive; returns its levels from the leaves up."""
    leaves = of_columns(records, "archive", "offset", "record").filter("archive is not null and offset is not null")
    level = leaves.select("archive", F.col("offset").cast("long").alias("at"), F.coalesce(
        F.sha2(F.col("record").cast("binary"), 256), F.lit("none")).alias("digest"))
    # Rows that repeat a position are one leaf.
    level = level.groupBy("archive", "at").agg(F.array_join(F.sort_array(F.collect_set("digest")), "+").alias("digest"))
    out = [write_parquet(level, f"{folder}/level-0")]
    for number in range(1, levels + 1):
        out.append(write_parquet(_digest(out[-1], number), f"{folder}/level-{number}"))
    return out


def _differ(ours: DataFrame, theirs: DataFrame, within: DataFrame | None, below: int) -> DataFrame:
    """Nodes whose digests differ or that one side lacks, under the parents in ``within``."""
    if within is not None:
        parents = within.select("archive", F.col("at").alias("parent"))
        ours, theirs = (side.withColumn("parent", F.floor(F.col("at") / below))
                        .join(parents, ["archive", "parent"], "left_semi").drop("parent") for side in (ours, theirs))
    both = ours.withColumnRenamed("digest", "ours").join(theirs.withColumnRenamed("digest", "theirs"), ["archive", "at"], "full")
    return both.filter(~F.col("ours").eqNullSafe(F.col("theirs")))


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which two replicas differ: ``archive, offset, state``.

    Both sides have ``archive``, ``offset`` and ``record`` (bytes or text).  ``state`` is
    ``damaged`` when the bytes differ, ``missing`` when the replica lacks the record and
    ``extra`` when only the replica has it.  A null record is a value of its own.  Rows
    without an archive or offset are left out; rows with the same position count once
    per content.
    """
    folder = run_dir(original.sparkSession, "fixity")
    top = max(side.agg(F.max("offset")).first()[0] or 0 for side in (original, replica))
    levels = 1
    while FIRST_RANGE * FANOUT ** (levels - 1) <= top:
        levels += 1
    sides = [merkle_tree(side, f"{folder}/{name}", levels) for name, side in (("original", original), ("replica", replica))]
    found = None
    for level in range(levels, -1, -1):
        found = write_parquet(_differ(sides[0][level], sides[1][level], found, FIRST_RANGE if level == 0 else FANOUT),
                              f"{folder}/differ-{level}")
    state = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra").otherwise("damaged")
    return found.select("archive", F.col("at").alias("offset"), state.alias("state"))
