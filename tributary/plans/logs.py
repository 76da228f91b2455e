"""Replays of the change log from chosen start positions, and how far its readers are."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tributary.operators import lag
from tributary.plans.common import job, load
from tributary.session import table_path
from tributary.sources import logs

TOPIC = "test"
#: Start offsets of a restart at known positions (partition 4 at its end;
#: partition 5 unlisted, so from its beginning).
RESTART_OFFSETS = {0: 0, 1: 5, 2: 50, 3: 500, 4: logs.LATEST}
REPLAY_GROUP = "replay-audit"
REPLAY_TIME = "2026-03-05 00:00:00"


@job
def log_scan_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic ``test`` from per-partition start offsets."""
    return logs.scan_from_offsets(logs.read_log(spark, table_path(data_dir, "change_log")), TOPIC, RESTART_OFFSETS)


@job
def log_scan_from_committed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic ``test`` from the ``replay-audit`` group's committed positions."""
    log = logs.read_log(spark, table_path(data_dir, "change_log"))
    return logs.scan_from_committed(log, load(spark, data_dir, "consumer_offsets"), REPLAY_GROUP, TOPIC)


@job
def log_scan_from_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic ``test`` replayed from 2026-03-05 00:00 UTC."""
    return logs.scan_from_time(logs.read_log(spark, table_path(data_dir, "change_log")), TOPIC, REPLAY_TIME)


@job
def log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of topic ``test`` with its key, value and position, each position once."""
    return logs.distinct_positions(logs.read_log(spark, table_path(data_dir, "change_log"), TOPIC))


@job
def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unread records of every consumer group per topic partition, and the age of the oldest."""
    read = [logs.read_log(spark, table_path(data_dir, name)).select("topic", "partition", "offset", "timestamp")
            for name in ("change_log", "metric_log", "flight_log")]
    return lag.consumer_lag(load(spark, data_dir, "consumer_offsets"), reduce(DataFrame.unionByName, read))
