"""Session settings and shared storage locations.

Jobs run with a UTC session clock (all log times are UTC), adaptive query
execution with skew-join splitting (hot row keys), and a durable folder for
checkpoints and written tables taken from ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on.  They are applied by :func:`configure` on a
#: session the caller already owns and by :func:`build_session` on a new one.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    # AQE turns a shuffle join into a broadcast only when the side it measured
    # at run time is below this size.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`JOB_SETTINGS` to an existing session."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def for_batch(batch):
    """Apply the job settings to the session a micro-batch DataFrame runs in.

    Structured Streaming plans each micro-batch in a cloned session whose
    adaptive execution is off; the work inside ``foreachBatch`` is plain batch
    work, so it gets the settings back (shuffle partitions coalesced to the
    batch's size, skewed joins split).  A persisted table is coalesced too: every
    output of a batch reads it, and pays for each of its partitions.
    """
    configure(batch.sparkSession)
    batch.sparkSession.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
    return batch


def build_session(master: str | None = None, app_name: str = "tributary",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master or ""
    return master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Only a single-machine ``local[...]`` session without one gets a fresh
    folder of its own; on a cluster the setting is required, because a
    machine-local folder is invisible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="tributary-ckpt-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder for one run of a job under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tributary-runs/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Location of a named parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")
