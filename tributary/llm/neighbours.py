"""Exact nearest neighbours by inner product, as a join of Voronoi regions.

Adding one coordinate, ``sqrt(longest**2 - |v|**2)`` for data and 0 for queries,
turns the greatest inner product into the smallest Euclidean distance, so the
triangle inequality holds.  Data vectors go to the region of their nearest pivot.
A summary of each region (its radius and the distances of its innermost members)
bounds the distance of a query's k-th neighbour, and the query is sent only to
regions that can hold something nearer.  Regions are cut into blocks of even size,
so a vector that very many rows repeat does not fill one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.text import of_columns, prepare
from tributary.plans.common import run_dir, write_parquet

#: Number of Voronoi regions; pivots and summaries of so many regions are held by every task.
PIVOTS = 64
#: Queries that one task scores against a block.
QUERY_ROWS = 20_000


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _distances(vectors: np.ndarray, extra: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distances to pivots, whose last coordinate is the added one."""
    width = max(vectors.shape[1], pivots.shape[1] - 1)
    left = np.zeros((len(vectors), width + 1))
    left[:, :vectors.shape[1]], left[:, -1] = vectors, extra
    right = np.zeros((len(pivots), width + 1))
    right[:, :pivots.shape[1] - 1], right[:, -1] = pivots[:, :-1], pivots[:, -1]
    square = (left ** 2).sum(1)[:, None] + (right ** 2).sum(1) - 2 * left @ right.T
    return np.sqrt(np.maximum(square, 0))


def _lift(vectors: np.ndarray, longest: float) -> np.ndarray:
    return np.sqrt(np.maximum(longest - (vectors ** 2).sum(1), 0))


def _assign(pivots: np.ndarray, longest: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch["v"])
                away = _distances(vectors, _lift(vectors, longest), pivots)
                region = away.argmin(axis=1)
                yield pa.record_batch({"id": batch["id"], "v": batch["v"], "region": pa.array(region, pa.int32()),
                                       "away": away[np.arange(len(region)), region]})
    return run


def _route(pivots: np.ndarray, summary: list, k: int):
    regions = np.array([r["region"] for r in summary])
    radius = np.array([r["radius"] for r in summary])
    blocks = np.array([r["blocks"] for r in summary])
    owner = np.repeat(np.arange(len(regions)), [len(r["inner"]) for r in summary])
    inner = np.concatenate([np.array(r["inner"]) for r in summary])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                vectors = _matrix(part["v"])
                away = _distances(vectors, np.zeros(len(vectors)), pivots[regions])
                reach = away[:, owner] + inner
                # One more than k, since the query itself may be among the members.
                bound = np.partition(reach, k, axis=1)[:, k] if reach.shape[1] > k else np.full(len(vectors), np.inf)
                row, to = np.nonzero(away - radius <= bound[:, None] * (1 + 1e-9) + 1e-3)
                many = blocks[to]
                block = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                row, to = pa.array(np.repeat(row, many)), np.repeat(to, many)
                yield pa.record_batch({"id": part["id"].take(row), "v": part["v"].take(row),
                                       "region": pa.array(regions[to], pa.int32()), "block": pa.array(block, pa.int32())})
    return run


def _best(k: int):
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def run(data: pa.Table, queries: pa.Table) -> pa.Table:
        if not data.num_rows or not queries.num_rows:
            return schema.empty_table()
        ids, asked = data["id"].to_numpy(), queries["id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, left, right, out = ids[order], _matrix(data["v"])[order], _matrix(queries["v"]), []
        width = min(left.shape[1], right.shape[1])
        for low in range(0, len(asked), 256):
            mine = asked[low:low + 256]
            score = right[low:low + 256, :width] @ left[:, :width].T
            score[mine[:, None] == ids] = -np.inf
            if len(ids) > k:
                # Every member above the k-th score, then ties by the order of ids.
                edge = np.partition(score, len(ids) - k, axis=1)[:, len(ids) - k, None]
                above, tied = score > edge, score == edge
                keep = above | (tied & (tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True)))
            else:
                keep = np.ones(score.shape, dtype=bool)
            row, column = np.nonzero(keep & np.isfinite(score))
            out.append(pa.table({"query_id": mine[row], "vec_id": ids[column],
                                 "score": score[row, column].astype(np.int64)}, schema=schema))
        return pa.concat_tables(out)
    return run


def nearest(vectors: DataFrame, asks: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` rows of greatest inner product for every row where ``asks``, a condition on ``id``, holds.

    Reads ``vec_id`` and ``embedding``; components count as ``floor(scale * x)``.
    Returns ``query_id, rank, vec_id, score``; ties go to the smaller ``vec_id``, and
    a row is never its own neighbour.  Vectors that are null, or hold a null, NaN or
    infinity, take no part, nor do rows without an id; of unequally long vectors the
    common components count.  An id that several rows repeat stands for the first of
    their vectors in array order.  Scores are exact up to 2**53.
    """
    spark = prepare(vectors.sparkSession)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (of_columns(vectors, "vec_id", "embedding")
            .filter("vec_id is not null and embedding is not null").filter(finite)
            .select(F.col("vec_id").cast("long").alias("id"), whole.alias("v"))
            .groupBy("id").agg(F.min("v").alias("v")).withColumn("asks", asks))
    folder = run_dir(spark, "nearest")
    rows = write_parquet(rows, f"{folder}/vectors")
    longest = rows.agg(F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x))).first()[0]
    if longest is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = _matrix(rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("v").toArrow()["v"])
    pivots = np.column_stack([pivots, _lift(pivots, longest)])
    placed = write_parquet(rows.select("id", "v").mapInArrow(
        _assign(pivots, longest), "id long, v array<long>, region int, away double"), f"{folder}/placed")

    # One row per region: a bounded summary.
    inward = Window.partitionBy("region").orderBy("away")
    inner = (placed.select("region", "away", F.row_number().over(inward).alias("n")).filter(F.col("n") <= k + 1)
             .groupBy("region").agg(F.collect_list("away").alias("inner")))
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    summary = (placed.groupBy("region").agg(F.max("away").alias("radius"), F.count("*").alias("members"))
               .join(inner, "region")).collect()
    even = -(-sum(r["members"] for r in summary) // spread)
    summary = [r.asDict() | {"blocks": -(-r["members"] // even)} for r in summary]

    asking = rows.filter("asks").select("id", "v")
    chunks = -(-asking.count() // QUERY_ROWS)
    queries = (asking.mapInArrow(_route(pivots, summary, k), "id long, v array<long>, region int, block int")
               .withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(max(chunks, 1)))))
    blocks = F.create_map(*[F.lit(x) for r in summary for x in (r["region"], r["blocks"])])
    data = (placed.withColumn("block", F.pmod(F.xxhash64("id"), blocks[F.col("region")]).cast("int"))
            .withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(chunks, 1) - 1).cast("long"))))
            .select("id", "v", "region", "block", "chunk"))
    keys = ["region", "block", "chunk"]
    found = data.groupBy(keys).cogroup(queries.groupBy(keys)).applyInArrow(
        _best(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
