"""A local session without a shared folder gets one of its own."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
from tributary.session import build_session, checkpoint_root, new_run_dir
spark = build_session("local[1]", shuffle_partitions=1)
assert spark.conf.get("spark.checkpoint.dir", None) is None
first, second = new_run_dir(spark, "a"), new_run_dir(spark, "a")
assert first != second
spark.range(3).write.parquet(first)
assert spark.read.parquet(first).count() == 3 and checkpoint_root(spark)
print("written")
"""


def test_jobs_write_without_the_setting(tmp_path):
    """Runs in a process whose Spark settings don't name a checkpoint folder."""
    env = {k: v for k, v in os.environ.items() if k != "PYSPARK_GATEWAY_PORT"}
    env |= {"PYTHONPATH": ROOT, "SPARK_CONF_DIR": str(tmp_path)}
    done = subprocess.run([sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True, timeout=300)
    assert "written" in done.stdout, done.stderr[-2000:]
