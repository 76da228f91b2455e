"""Log sources: read a topic in the log-reader schema and choose where to start.

A log table is any Parquet table in the :data:`~tributary.schemas.LOG` schema
(a landed Kafka topic).  Start positions follow the log reader's options: given
per-partition offsets, a consumer group's committed offsets, or the first
record at or after a time.  Start positions are one row per partition, so they
are joined by broadcast: their size is bounded by the partition count, not by
the data.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.schemas import LOG, LOG_COLUMNS, POSITION

#: Offset value meaning "start at the end of the partition".
LATEST = -1


def read_log(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    """Read a landed log, optionally one topic of it (the filter reaches the scan)."""
    df = spark.read.schema(LOG).parquet(path)
    return df if topic is None else df.where(F.col("topic") == topic)


def stream_log(spark: SparkSession, path: str, topic: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed log folder as a stream in the log schema.

    New files in the folder are new records; each micro-batch takes at most
    ``max_files_per_trigger`` files.  With a Kafka cluster the same jobs take
    ``spark.readStream.format("kafka")``, whose columns are this schema.
    """
    reader = spark.readStream.schema(LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, name = _folder_and_filter(spark, path)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    df = reader.parquet(folder)
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    return df


def _folder_and_filter(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A stream reads folders: a single landed file is read as its folder filtered to its name."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return p.getParent().toString(), p.getName()
    return path, None


def log_partitions(spark: SparkSession, path: str, topic: str | None = None) -> list[int]:
    """Partitions that a landed log holds records of (one narrow column is read)."""
    return sorted(r["partition"] for r in read_log(spark, path, topic).select("partition").distinct().collect())


def distinct_positions(log: DataFrame) -> DataFrame:
    """Keep one copy of each redelivered record (same topic, partition, offset)."""
    return log.dropDuplicates(POSITION)


def _start_table(spark: SparkSession, starts: Mapping[int, int]) -> DataFrame:
    schema = T.StructType([T.StructField("partition", T.IntegerType()),
                           T.StructField("start", T.LongType())])
    return spark.createDataFrame([(int(p), int(o)) for p, o in starts.items()], schema)


def scan_from_offsets(log: DataFrame, topic: str, starts: Mapping[int, int]) -> DataFrame:
    """Records of ``topic`` at or after a start offset per partition.

    ``starts`` maps partition -> offset; :data:`LATEST` means the end of that
    partition (its largest offset plus one).  Partitions not listed are read
    from their beginning.
    """
    spark = log.sparkSession
    records = log.where(F.col("topic") == topic)
    table = _start_table(spark, starts)
    if any(o == LATEST for o in starts.values()):
        ends = (records.groupBy("partition").agg((F.max("offset") + 1).alias("end")))
        table = (table.join(F.broadcast(ends), "partition", "left")
                 .select("partition", F.when(F.col("start") == LATEST, F.coalesce("end", F.lit(0)))
                         .otherwise(F.col("start")).alias("start")))
    return _from_starts(records, table)


def _from_starts(records: DataFrame, starts: DataFrame) -> DataFrame:
    joined = records.join(F.broadcast(starts), "partition", "left")
    kept = joined.where(F.col("start").isNull() | (F.col("offset") >= F.col("start")))
    return distinct_positions(kept.select(*LOG_COLUMNS))


def committed_starts(offsets: DataFrame, group: str, topic: str) -> DataFrame:
    """Current committed offset per partition of a consumer group.

    The current commit is the latest ``commit_time`` (ties: the larger offset).
    A committed offset is the next record to read.
    """
    mine = offsets.where((F.col("group_id") == group) & (F.col("topic") == topic))
    return (mine.groupBy("partition")
            .agg(F.max_by("committed_offset", F.struct("commit_time", "committed_offset")).alias("start")))


def scan_from_committed(log: DataFrame, offsets: DataFrame, group: str, topic: str) -> DataFrame:
    """Resume ``topic`` from a group's committed positions; uncommitted partitions from the start."""
    records = log.where(F.col("topic") == topic)
    return _from_starts(records, committed_starts(offsets, group, topic))


def scan_from_time(log: DataFrame, topic: str, at) -> DataFrame:
    """Replay ``topic`` from a time: per partition, from the first offset stamped at or after it.

    Later records stamped earlier are included (this is a seek, not a filter).
    A partition with no record at or after the time yields nothing.
    """
    records = log.where(F.col("topic") == topic)
    starts = (records.where(F.col("timestamp") >= F.lit(at).cast("timestamp"))
              .groupBy("partition").agg(F.min("offset").alias("start")))
    kept = records.join(F.broadcast(starts), "partition", "inner").where(F.col("offset") >= F.col("start"))
    return distinct_positions(kept.select(*LOG_COLUMNS))
