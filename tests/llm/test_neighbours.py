"""Nearest neighbours against scores of all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tributary.llm import neighbours
from tributary.llm.neighbours import nearest


def brute(rows, k, every):
    good = {i: [math.floor(1024 * x) for x in v] for i, v in rows
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q, a in good.items():
        if q % every == 0:
            best = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in good.items() if i != q)[:k]
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    return sorted(out)


@pytest.mark.parametrize("seed,n,query_rows", [(1, 900, 20_000), (2, 60, 7), (3, 4, 20_000)])
def test_equals_all_pairs(spark, monkeypatch, seed, n, query_rows):
    monkeypatch.setattr(neighbours, "QUERY_ROWS", query_rows)
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [c + rng.gauss(0, .05) for c in rng.choice(centres)]) for i in range(n)]
    rows += [(i, centres[0]) for i in range(n, n + 40)]
    rows += [(2000, None), (2001, [None] * 6), (2010, [math.nan] * 6), (2020, [math.inf] * 6), (None, centres[1]), (2030, [0.0] * 6)]
    rng.shuffle(rows)
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows],
                                  "vec_id long, embedding array<double>, rank int, region string")
    got = nearest(table, F.col("id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute(rows, 10, 10)


def test_empty_and_single(spark):
    schema = "vec_id long, embedding array<float>"
    assert nearest(spark.createDataFrame([], schema), F.lit(True)).collect() == []
    assert nearest(spark.createDataFrame([(1, [1.0]), (1, [1.0])], schema), F.lit(True)).collect() == []
