"""A downstream copy of the source tables, kept current from the published change feed.

The feed may repeat old stretches days later, after newer changes of the same rows.  So
changes apply by their place in the source, not in the feed.  Per row, the fold keeps the
last write of every column and the last delete, which is a barrier: a column counts
only if it was written after the last delete.  An old change that arrives after a
delete is thus harmless.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tributary.functions.text import DELETE_FLAG
from tributary.operators.cdc import LINEAGE_FIELDS, map_value
from tributary.operators.feed import distinct_changes
from tributary.session import for_batch
from tributary.streaming.ledger import BatchOutput, Folded

#: Last write per column; a row's last delete stands under the null column.
WRITE_SCHEMA = T.StructType([
    T.StructField("op_topic", T.StringType()), T.StructField("seq_no", T.StringType()), T.StructField("col", T.StringType()),
    T.StructField("val", T.StringType()), T.StructField("offset", T.LongType()), T.StructField("partition", T.LongType())])
ASIDE_SCHEMA = T.StructType([
    T.StructField("op_topic", T.StringType()), T.StructField("op_partition", T.StringType()),
    T.StructField("op_offset", T.StringType()), T.StructField("record", T.MapType(T.StringType(), T.StringType()))])


def whole_number(text: Column) -> Column:
    """A long from plain ASCII digits without leading zeros; else null."""
    return F.when(text.rlike(r"\A(0|[1-9][0-9]*)\z"), text.try_cast("long"))


def fold_writes(writes: DataFrame) -> DataFrame:
    """Last write per row and column, and each row's last delete; folds again."""
    last = F.max_by(F.struct("val", "offset", "partition"), F.struct("offset", "partition")).alias("w")
    return writes.groupBy("op_topic", "seq_no", "col").agg(last).select("op_topic", "seq_no", "col", "w.*")


@dataclass
class FeedMirror:
    """The mirrored tables under ``root``, and the changes that could not be used."""

    spark: SparkSession
    root: str
    save_every: int = 50

    def __post_init__(self):
        r = self.root.rstrip("/")
        self.writes = Folded(self.spark, f"{r}/writes", WRITE_SCHEMA, fold_writes)
        self.aside = BatchOutput(self.spark, f"{r}/aside", ASIDE_SCHEMA)
        self.checkpoint = f"{r}/_checkpoint"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply the changes of one batch; those without a row or a place in the source go aside."""
        for_batch(batch)
        changes = distinct_changes(batch).withColumns({
            "seq_no": map_value(F.col("record"), "seq_no"),
            "offset": whole_number(F.col("op_offset")), "partition": whole_number(F.col("op_partition"))}).persist()
        usable = F.col("seq_no").isNotNull() & F.col("offset").isNotNull() & F.col("partition").isNotNull()
        deleted = F.coalesce(map_value(F.col("record"), DELETE_FLAG) == "true", F.lit(False))
        fields = F.map_entries(F.map_filter("record", lambda name, _: ~name.isin(DELETE_FLAG, *LINEAGE_FIELDS)))
        barrier = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("value")))
        try:
            self.aside.write(changes.where(~usable).select(ASIDE_SCHEMA.fieldNames()), batch_id)
            written = changes.where(usable).select("op_topic", "seq_no", "offset", "partition",
                                                   F.explode(F.when(deleted, barrier).otherwise(fields)).alias("e"))
            self.writes.write(written.select("op_topic", "seq_no", F.col("e.key").alias("col"), F.col("e.value").alias("val"),
                                             "offset", "partition"), batch_id)
        finally:
            changes.unpersist()
        if (batch_id + 1) % self.save_every == 0:
            self.writes.save(batch_id)

    def start(self, feed: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = feed.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", self.checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def table(self) -> DataFrame:
        """The copy after all batches: ``op_topic, seq_no, col, val`` of every row still present."""
        at = F.struct("offset", "partition")
        # At most one row per column here, so this window is small per row.
        deleted = F.max(F.when(F.col("col").isNull(), at)).over(Window.partitionBy("op_topic", "seq_no"))
        return (self.writes.read().withColumn("_deleted", deleted)
                .where(F.col("col").isNotNull() & (F.col("_deleted").isNull() | (at > F.col("_deleted"))))
                .select("op_topic", "seq_no", "col", "val"))
