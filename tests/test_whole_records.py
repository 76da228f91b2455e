"""Text after a record's JSON object, line ends in numbers, and repeated feed records.

All records are made up for the test."""

import json

import pytest
from helpers import change, log_df
from pyspark.sql import functions as F

from tributary.functions.json import parses_as_object, strict_long
from tributary.operators import cdc
from tributary.operators.feed import distinct_changes

GOOD = '{"op_type":"I","after":{"seq_no":"1"}}'


@pytest.mark.parametrize("after", [" junk }", " " + GOOD, "] }", ", {}", ',"end of record"] }'])
def test_text_after_the_object_is_malformed(spark, after):
    log = log_df(spark, [change(1, None, None, raw=(GOOD + after).encode()), change(2, None, None, raw=GOOD.encode())])
    assert {r.offset: r.reason for r in cdc.decode(log).collect()} == {1: "malformed", 2: None}
    text = spark.createDataFrame([(GOOD + after,), (GOOD + " \n",)], "t string")
    assert [r[0] for r in text.select(parses_as_object(F.col("t"))).collect()] == [False, True]


def test_integers_end_at_the_end(spark):
    text = spark.createDataFrame([("12\n",), ("12",), ("-3",)], "t string")
    assert [r[0] for r in text.select(strict_long(F.col("t"))).collect()] == [None, 12, -3]


def test_feed_changes_once(spark):
    def published(offset, when, **more):
        record = {"op_topic": "a", "op_partition": "0", "op_offset": "7", "op_time": when, "seq_no": None} | more
        return change(offset, None, None, raw=json.dumps(record).encode())
    rows = [published(5, "late"), published(3, "early"), published(3, "early"), published(4, "x", op_offset="07"),
            published(1, "number", n=1), published(2, "nested", n={"a": "b"}), published(6, "no", op_offset=None),
            change(8, None, None, raw=b"{"), change(9, None, None, raw=b"[1]")]
    got = {r.op_offset: r.record for r in distinct_changes(log_df(spark, rows)).collect()}
    assert {k: v["op_time"] for k, v in got.items()} == {"7": "early", "07": "x"}
    assert got["7"]["seq_no"] is None and "seq_no" in got["7"]
