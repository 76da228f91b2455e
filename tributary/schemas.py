"""Table schemas shared by the jobs.

``LOG`` is the log-reader schema (the Kafka source schema); the others are the
decoded shapes of the three topics and of the loaders' person records.
"""

from pyspark.sql import types as T

#: Raw log records: one row per message, ``(topic, partition, offset)`` its position.
LOG = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])
LOG_COLUMNS = [f.name for f in LOG.fields]
POSITION = ["topic", "partition", "offset"]

#: Change envelope as decoded from a change message.  Images stay string maps so
#: that an absent column, a null column and a valued column remain distinct.
ENVELOPE = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("op_type", T.StringType()),
    T.StructField("op_ts", T.StringType()),
    T.StructField("current_ts", T.StringType()),
    T.StructField("pos", T.StringType()),
    T.StructField("before", T.MapType(T.StringType(), T.StringType())),
    T.StructField("after", T.MapType(T.StringType(), T.StringType())),
])

#: Metric events; ``num`` and ``timestampOp`` are read as text first and cast
#: strictly, so a quoted integer is accepted and anything else becomes null.
METRIC_TEXT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("num", T.StringType()),
    T.StructField("ts", T.StringType()),
    T.StructField("timestampOp", T.StringType()),
])
METRIC = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("num", T.LongType()),
    T.StructField("ts", T.StringType()),
    T.StructField("timestampOp", T.LongType()),
])

#: Flight messages, the declared twelve-field table.
FLIGHT = T.StructType([
    T.StructField("flight", T.IntegerType()),
    T.StructField("timestamp_verbose", T.TimestampType()),
    T.StructField("msg_type", T.StringType()),
    T.StructField("track", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("altitude", T.StringType()),
    T.StructField("counter", T.StringType()),
    T.StructField("lon", T.StringType()),
    T.StructField("icao", T.StringType()),
    T.StructField("vr", T.StringType()),
    T.StructField("lat", T.StringType()),
    T.StructField("speed", T.StringType()),
])

#: Person records of the loaders.
STUDENT = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("sex", T.StringType()),
    T.StructField("sid", T.StringType()),
])
