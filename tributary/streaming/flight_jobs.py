"""Streaming job over the flight topic: highest altitude text per flight and day.

Each micro-batch decodes its records and writes partial maxima per (flight,
UTC day); the result is the maximum of the partials, so a late record still
counts and every window is final once its records are consumed.  The result is
published as one JSON record per (flight, day) to an output log.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tributary.operators import metrics as m
from tributary.operators import windows as win
from tributary.sources.logs import distinct_positions
from tributary.session import for_batch
from tributary.streaming.ledger import BatchOutput

PARTIAL_SCHEMA = T.StructType([
    T.StructField("flight", T.IntegerType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("max_altitude", T.StringType()),
])


def with_altitude(flights: DataFrame) -> DataFrame:
    """Flight rows that have a flight number, a time and a non-empty altitude."""
    return flights.where(F.col("flight").isNotNull() & F.col("timestamp_verbose").isNotNull()
                         & F.col("altitude").isNotNull() & (F.col("altitude") != ""))


@dataclass
class DailyMaxJob:
    spark: SparkSession
    root: str

    def __post_init__(self):
        r = self.root.rstrip("/")
        self.partials = BatchOutput(self.spark, f"{r}/partials", PARTIAL_SCHEMA)
        self.checkpoint = f"{r}/_checkpoint"
        self.output = f"{r}/daily-max"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        for_batch(batch)
        flights = m.decode_flights(distinct_positions(batch))
        partial = win.daily_max(with_altitude(flights), "flight", "timestamp_verbose", "altitude")
        self.partials.write(partial, batch_id)

    def start(self, stream: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", self.checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def result(self) -> DataFrame:
        return self.partials.read().groupBy("flight", "window_start").agg(
            F.max("max_altitude").alias("max_altitude"))

    def publish(self) -> DataFrame:
        """Write the result as JSON records to the output log; return the result."""
        result = self.result()
        result.select(F.to_json(F.struct("flight", "window_start", "max_altitude")).alias("value")).write.mode(
            "errorifexists").text(self.output)
        return result
