"""Jobs that sort cells get shuffle partitions in proportion to the log."""

import pytest

from tributary.plans import cdc, common

COUNT = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.mark.parametrize("name", ["cdc_lookup_enrich", "cdc_flatten_carry", "job_cdc_history"])
def test_longer_logs_get_more_partitions(spark, tmp_path, monkeypatch, name):
    """Changes made up for the test."""
    value = "concat('{\"op_type\": \"I\", \"after\": {\"seq_no\": \"', id % 7, '\"}}')"
    spark.range(120).selectExpr(
        "cast(cast(id AS string) AS binary) AS key", f"cast({value} AS binary) AS value", "'test' AS topic", "0 AS partition",
        "id AS offset", "timestamp'2026-01-01 00:00:00' AS timestamp").write.parquet(str(tmp_path / "change_log.parquet"))
    seen, write = [], cdc.write_parquet
    monkeypatch.setattr(cdc, "write_parquet", lambda *args: seen.append(spark.conf.get(COUNT, None)) or write(*args))
    monkeypatch.setattr(common, "TASK_RECORDS", 5, raising=False)
    assert getattr(cdc, name)(spark, str(tmp_path)).count() >= 7
    assert set(seen) == {"24"} and spark.conf.get(COUNT, None) is None
