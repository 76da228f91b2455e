"""Start-position options for the Kafka source."""

import json

from tributary.sources.kafka import committed_offsets_option, offsets_option


def test_offsets_option():
    got = json.loads(offsets_option("test", {1: 5, 0: 0, 4: -1}))
    assert got == {"test": {"0": 0, "1": 5, "4": -1}}


def test_committed_offsets_option(spark):
    commits = spark.createDataFrame([(0, 7), (3, 12)], "partition int, start long")
    assert json.loads(committed_offsets_option(commits, "test")) == {"test": {"0": 7, "3": 12}}
