"""Shared plumbing of the runnable jobs: reading input tables, writing outputs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tributary.session import new_run_dir, table_path

#: Log records per shuffle partition, and shuffled bytes per task, of the jobs that sort cells.
TASK_RECORDS = 50_000
TASK_BYTES = "16MB"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and return it read back.

    Reading the written table cuts the lineage, so callers that go on with the
    result do not recompute the plan that produced it.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_step(df: DataFrame, path: str) -> DataFrame:
    """Like :func:`write_parquet`, for a step of a long job: its shuffle files are removed once it is written.

    Else they stay on the executors' disks until Spark's driver happens to collect garbage.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = df.sparkSession.conf.get(name, None)
    df.sparkSession.conf.set(name, "true")
    try:
        return write_parquet(df, path)
    finally:
        df.sparkSession.conf.unset(name) if before is None else df.sparkSession.conf.set(name, before)


def write_json(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON lines (one object per row)."""
    df.write.mode("errorifexists").json(path)


def write_text(df: DataFrame, path: str) -> None:
    """Write the single string column of ``df`` as text lines."""
    df.write.mode("errorifexists").text(path)


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one run of job ``name``."""
    return new_run_dir(spark, name)


@contextmanager
def bounded_tasks(spark: SparkSession, records: int) -> Iterator[None]:
    """Run shuffles over ``records`` log records with tasks that don't grow with the log.

    Cells shuffle compressed and take about 20 times as much memory in a sort.  So
    there are more partitions the longer the log is, and only small ones share a task.
    Holds for what runs inside, such as a write, not for a plan that runs later.
    """
    count, size = "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = {name: spark.conf.get(name, None) for name in (count, size)}
    spark.conf.set(count, str(max(int(before[count] or spark.conf.get("spark.sql.shuffle.partitions")), records // TASK_RECORDS)))
    spark.conf.set(size, TASK_BYTES)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def job(fn):
    """Mark a ``(spark, data_dir)`` job: it runs with the job settings applied."""
    import functools

    from tributary.session import configure

    @functools.wraps(fn)
    def run(spark: SparkSession, data_dir: str, *args, **kwargs):
        configure(spark)
        return fn(spark, data_dir, *args, **kwargs)

    return run
