"""Replay-safe micro-batch outputs.

``foreachBatch`` may run a batch again after a failure -- even after some of
its outputs were written.  Each output therefore writes a batch into its own
folder ``batch_id=N/attempt=A`` and counts only attempts that Spark's commit
protocol finished (``_SUCCESS``).  A batch that already has a committed attempt
is not written again, so a replay neither loses nor doubles rows, and nothing
is ever deleted.  Readers see every committed batch exactly once.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class StopPoint(RuntimeError):
    """Raised by a restart drill to stop a job between two of its writes."""


_BATCH = re.compile(r"batch_id=(\d+)/attempt=([^/]+)/_SUCCESS$")


class BatchOutput:
    """One append-only output of a streaming job, written per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None,
                 fmt: str = "parquet"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.fmt = fmt

    # Hadoop file system calls run on the driver and touch metadata only.
    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm, p.getFileSystem(conf)

    def committed(self) -> dict[int, str]:
        """Committed attempt folder per batch id (the first one in name order)."""
        jvm, fs = self._fs()
        statuses = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{self.path}/batch_id=*/attempt=*/_SUCCESS"))
        found: dict[int, str] = {}
        for st in statuses or []:
            full = st.getPath().toString()
            m = _BATCH.search(full)
            if not m:
                continue
            b = int(m.group(1))
            folder = full[: -len("/_SUCCESS")]
            if b not in found or folder < found[b]:
                found[b] = folder
        return found

    def _attempt(self, batch_id: int) -> str | None:
        """Committed attempt folder of one batch (lists that batch only)."""
        jvm, fs = self._fs()
        found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{self.path}/batch_id={batch_id}/attempt=*/_SUCCESS"))
        return min((st.getPath().getParent().toString() for st in found or []), default=None)

    def has(self, batch_id: int) -> bool:
        """Whether ``batch_id`` has a committed attempt."""
        return self._attempt(batch_id) is not None

    def batch(self, batch_id: int) -> DataFrame | None:
        """The rows of one committed batch, if there is one; other batches aren't looked at."""
        folder = self._attempt(batch_id)
        return None if folder is None else self.spark.read.format(self.fmt).load(folder)

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Write one batch unless it is already committed; return whether it wrote."""
        if self.has(batch_id):
            return False
        target = f"{self.path}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
        df.write.mode("errorifexists").format(self.fmt).save(target)
        return True

    def read(self, upto: int | None = None, before: int | None = None, after: int | None = None) -> DataFrame:
        """Committed batches (optionally ``<= upto``, ``< before``, ``> after``), with ``batch_id``."""
        folders = self.committed()
        keep = [f for b, f in sorted(folders.items())
                if (upto is None or b <= upto) and (before is None or b < before)
                and (after is None or b > after)]
        if not keep:
            if self.schema is None:
                raise ValueError(f"no committed batch in {self.path} and no schema given")
            empty = self.spark.createDataFrame([], self.schema)
            return empty.withColumn("batch_id", F.lit(None).cast("int"))
        df = self.spark.read.format(self.fmt).option("basePath", self.path).load(keep)
        return df.drop("attempt") if "attempt" in df.columns else df


class Folded:
    """A table that is a fold of all micro-batches, cheap to read at any age.

    ``fold`` reduces rows to one per key and keeps their columns.  Folding folded rows
    again, in any grouping, must give the same as folding all rows at once.  Every
    batch is folded before it is written.  :meth:`save` keeps the fold of all batches so
    far, and later reads take the latest saved fold and only the batches after it.
    Saved folds are batch outputs too, so a crash while saving one leaves nothing behind
    that a retry would trip over.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, fold: Callable[[DataFrame], DataFrame]):
        self.batches = BatchOutput(spark, f"{path}/batches", schema)
        self.saved = BatchOutput(spark, f"{path}/saved", schema)
        self.fold = fold

    def write(self, rows: DataFrame, batch_id: int) -> bool:
        return self.batches.write(self.fold(rows), batch_id)

    def parts(self, before: int | None = None) -> list[DataFrame]:
        """The latest saved fold and the later batches, each only if there is one."""
        upto = max((b for b in self.saved.committed() if before is None or b < before), default=None)
        saved = [] if upto is None else [self.saved.read(upto=upto, after=upto - 1).drop("batch_id")]
        later = any((before is None or b < before) and (upto is None or b > upto) for b in self.batches.committed())
        return [*saved, self.batches.read(before=before, after=upto).drop("batch_id")] if later else saved

    def read(self, before: int | None = None) -> DataFrame:
        """The table after all batches, or after those before ``before``."""
        parts = self.parts(before)
        if not parts:
            return self.batches.read(before=-1).drop("batch_id")
        return self.fold(reduce(DataFrame.unionByName, parts))

    def save(self, upto: int) -> None:
        """Save the fold of all batches up to ``upto``, unless that is done."""
        if not self.saved.has(upto):
            self.saved.write(self.read(before=upto + 1), upto)
