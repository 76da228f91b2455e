"""Heavy hitters in bounded memory: Misra-Gries summaries merged across tasks.

Each task keeps at most ``k`` counters while it streams its rows (a summary of
a frequency table that under-counts every key by at most ``n / (k + 1)``).
Summed over tasks, an estimate is below a key's true count by at most
``N / (k + 1)``, so every key with a share of at least ``threshold`` has an
estimate of at least ``threshold - 1 / (k + 1)`` of ``N``.  Those candidates are
at most ``1 / (threshold - 1 / (k + 1))`` keys -- a proven bound -- and are
recounted exactly with a broadcast semi-join.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Python workers receive this module's functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMMARY_SCHEMA = "key string, count long, is_total boolean"


def _summarize(key: str, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        seen = 0
        for b in batches:
            seen += len(b)
            counts = b[key].value_counts(dropna=True)
            summary = summary.add(counts, fill_value=0)
            if len(summary) > k:
                cut = summary.nlargest(k + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        out = pd.DataFrame({"key": summary.index.astype(str), "count": summary.astype("int64").values,
                            "is_total": False})
        total = pd.DataFrame({"key": [None], "count": [seen], "is_total": [True]})
        yield pd.concat([out, total], ignore_index=True)
    return run


def heavy_hitters(rows: DataFrame, key: str, threshold: float = 0.01, k: int = 1000) -> DataFrame:
    """Keys holding at least ``threshold`` of all rows, with their exact share.

    ``rows`` is read twice (summaries, then the recount of the candidates);
    callers pass a narrow, persisted frame.
    """
    if not 0 < threshold <= 1 or threshold <= 1 / (k + 1):
        raise ValueError("k must exceed 1 / threshold")
    summaries = rows.select(key).mapInPandas(_summarize(key, k), SUMMARY_SCHEMA)
    summaries = summaries.persist()
    total = summaries.where("is_total").agg(F.sum("count")).first()[0] or 0
    floor = (threshold - 1.0 / (k + 1)) * total
    # At most 1 / (threshold - 1 / (k + 1)) keys qualify, so the set is small by proof.
    found = (summaries.where(~F.col("is_total")).groupBy("key").agg(F.sum("count").alias("est"))
             .where(F.col("est") >= F.lit(floor)).select("key").collect())
    summaries.unpersist()
    spark = rows.sparkSession
    candidates = spark.createDataFrame([(r.key,) for r in found], f"{key} string")
    exact = rows.join(F.broadcast(candidates), key, "left_semi").groupBy(key).agg(F.count("*").alias("n"))
    return exact.where(F.col("n") >= F.lit(threshold * total)).select(
        key, (F.col("n") / F.lit(max(total, 1))).cast("double").alias("share"))
