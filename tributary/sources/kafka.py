"""Kafka edges of the jobs: the log source and the keyed output log.

Spark's Kafka source yields exactly the log schema the jobs read
(``key, value, topic, partition, offset, timestamp``), so a deployment swaps
:func:`tributary.sources.logs.stream_log` for :func:`stream_topic` and nothing
else changes.  Start positions map onto the connector's options: per-partition
offsets (``startingOffsets``), a time seek (``startingTimestamp``), or a
consumer group's committed offsets read from a table.

The connector jar is not bundled; these helpers only build options and plans.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.schemas import LOG_COLUMNS


def offsets_option(topic: str, starts: Mapping[int, int]) -> str:
    """``startingOffsets`` JSON for per-partition offsets (-2 earliest, -1 latest)."""
    return json.dumps({topic: {str(int(p)): int(o) for p, o in sorted(starts.items())}})


def committed_offsets_option(commits: DataFrame, topic: str) -> str:
    """``startingOffsets`` JSON from committed positions (``partition, start`` rows).

    The table has one row per partition, so collecting it is bounded by the
    topic's partition count.
    """
    rows = commits.select("partition", "start").collect()
    return offsets_option(topic, {r.partition: r.start for r in rows})


def stream_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
                 starting_timestamp: int | None = None, max_offsets_per_trigger: int | None = None,
                 **options: str) -> DataFrame:
    """A Kafka topic as a stream in the log schema.

    ``max_offsets_per_trigger`` bounds each micro-batch, which is what keeps
    per-batch work (and anything broadcast from a batch) bounded.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic))
    if starting_timestamp is not None:
        reader = reader.option("startingTimestamp", str(starting_timestamp))
    else:
        reader = reader.option("startingOffsets", starting_offsets)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(*LOG_COLUMNS)


def publish(records: DataFrame, servers: str, **options: str) -> None:
    """Write keyed records (``key, value, topic`` strings) to Kafka.

    Kafka's sink is at-least-once: consumers de-duplicate on the source
    position carried in each record (``op_topic, op_partition, op_offset``).
    """
    out = records.select(F.col("key").cast("binary").alias("key"),
                         F.col("value").cast("binary").alias("value"), "topic")
    writer = out.write.format("kafka").option("kafka.bootstrap.servers", servers)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()
