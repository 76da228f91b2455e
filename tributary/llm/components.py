"""Connected components of an edge table, by alternating star contractions.

Each pass is a grouped minimum (combined before the shuffle, so a vertex with
very many neighbours costs no more than others) and a join.  Every pass is
written to the shared folder, which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.plans.common import run_dir, write_step


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Connect each vertex's larger (or else smaller) neighbours to its smallest neighbour."""
    both = edges.select("a", "b")
    if large:
        both = both.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    met = both.join(low, "a")
    if large:
        out = met.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = met.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(
            low.select("a", F.col("low").alias("b")))
    return out.filter("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` of every vertex that has an edge to a smaller one in its component.

    ``edges`` has two long columns ``a`` and ``b``; loops, repeats, nulls and both
    directions are allowed.  ``component`` is the smallest vertex id reachable;
    that smallest vertex itself has no row.
    """
    folder = run_dir(edges.sparkSession, "components")
    a, b = edges.columns[:2]
    now = write_step(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                        .filter("a > b").distinct(), f"{folder}/pass-0")
    state, n = None, 0
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return now.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state, n = seen, n + 1
        now = write_step(_star(_star(now, large=True), large=False), f"{folder}/pass-{n}")
