"""How far consumer groups are behind the logs they read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Offsets per bitmap, as Spark's bitmap functions size them.
CHUNK = 32_768


def consumer_lag(commits: DataFrame, log: DataFrame) -> DataFrame:
    """Unread records per group, topic and partition, and the age of the oldest.

    ``commits`` has ``group_id, topic, partition, committed_offset, commit_time``, of which the
    latest commit counts (of equal times, the larger offset).  Offsets have gaps and
    records may repeat, so distinct offsets are counted.  One pass over the log
    marks the offsets of each chunk in a bitmap, which combines before the shuffle.  A
    group then adds up whole chunks above its commit, and only the chunk that holds the
    commit is looked at record by record.
    """
    place = ["topic", "partition"]
    chunk = F.floor(F.col("offset") / CHUNK).cast("long")
    marked = F.bitmap_construct_agg(F.col("offset") % CHUNK)
    chunks = log.groupBy(*place, chunk.alias("chunk")).agg(
        F.bitmap_count(marked).alias("n"), F.min("timestamp").alias("oldest"), (F.max("offset") + 1).alias("end"))
    current = commits.groupBy("group_id", *place).agg(
        F.max_by("committed_offset", F.struct("commit_time", "committed_offset")).alias("committed_offset"))
    ends = chunks.groupBy(*place).agg(F.max("end").alias("end_offset"))
    reads = (commits.select("group_id", "topic").distinct().join(ends.select(*place), "topic")
             .unionByName(current.select("group_id", *place)).distinct()
             .join(current, ["group_id", *place], "left").join(ends, place, "left"))

    within = F.floor(F.col("committed_offset") / CHUNK).cast("long")
    above = reads.join(chunks, place).where(F.col("committed_offset").isNull() | (F.col("chunk") > within))
    edge = (log.select(*place, "offset", "timestamp", chunk.alias("chunk"))
            .join(current.withColumn("chunk", within), [*place, "chunk"]).where("offset >= committed_offset")
            .groupBy("group_id", *place).agg(F.bitmap_count(marked).alias("n"), F.min("timestamp").alias("oldest")))
    unread = above.select("group_id", *place, "n", "oldest").unionByName(edge).groupBy("group_id", *place).agg(
        F.sum("n").alias("unread"), F.min("oldest").alias("oldest_unread"))
    return reads.join(unread, ["group_id", *place], "left").select(
        "group_id", *place, "committed_offset", "end_offset", F.coalesce("unread", F.lit(0)).alias("unread"), "oldest_unread")
