"""Ranked search against scores of all documents."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tributary.llm import ranked
from tributary.llm.ranked import build_index, search
from tributary.plans.common import run_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
A_TO_Z = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(A_TO_Z))


def plain(docs, items, k=10):
    """Score every document for every item."""
    held = [(i, Counter(terms(text))) for i, text in docs if i is not None]
    df, total = Counter(t for _, c in held for t in c), sum(sum(c.values()) for _, c in held)
    n, asked = sum(bool(c) for _, c in held), {}
    for i, text in items:
        asked.setdefault(i, set()).update(terms(text))
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * d + 1))) for t, d in df.items()}
    out = []
    for item, wanted in asked.items():
        scored = []
        for i, c in held:
            m = 10 + 90 * sum(c.values()) * n // max(total, 1)
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted if t in c)
            if score > 0:
                scored.append((-score, i))
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k])]
    return sorted(out, key=str)


def made_up(rng, n):
    """Texts made up for the test, of words whose frequency falls with their number."""
    words = ["the", "The", "été", "x1", "don't", "İ", "ſ", "a-b"] + [f"w{i}" for i in range(300)]
    odds = [1 / (i + 1) for i in range(len(words))]
    return [" ".join(rng.choices(words, odds, k=rng.choice([1, 5, 40, 200]))) for _ in range(n)]


@pytest.mark.parametrize("seed,n,pass_terms", [(1, 900, 50_000), (2, 300, 20), (3, 4, 50_000)])
def test_equals_all_scores(spark, monkeypatch, seed, n, pass_terms):
    monkeypatch.setattr(ranked, "PASS_TERMS", pass_terms)
    rng = random.Random(seed)
    docs = list(enumerate(made_up(rng, n)))
    docs += [(n, None), (n + 1, ""), (n + 2, " \t-!"), (None, "w1 w2"), (n + 3, "w7 " * 500_000), (n + 4, docs[0][1]), docs[1], docs[1]]
    items = list(enumerate(made_up(rng, 30))) + [(50, docs[0][1]), (51, None), (52, "unheard"), (None, "w3"), (3, "w9 w9")]
    rng.shuffle(docs)
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, score int, terms string").repartition(3)
    asked = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, term string")
    got = search(build_index(table, run_dir(spark, "index")), asked)
    assert sorted(map(tuple, got.collect()), key=str) == plain(docs, items)


def test_pair_bounds_hold_and_are_tighter(spark):
    """No document passes its block's bound, and joint bounds lie below the sum of single ones."""
    rng = random.Random(5)
    docs = list(enumerate(made_up(rng, 600)))
    index = build_index(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1), run_dir(spark, "index"))
    row = index.shards.first()
    known = {r.term: r.weight for r in index.terms.collect()}
    wanted = np.array(sorted(known))
    weights = np.array([known[t] for t in wanted.tolist()])
    shard = ranked.Shard([np.array(row[c]) for c in ("docs", "first", "terms", "ids", "impact", "joint")], wanted, weights)
    query = ranked.plan_query(index.frequent[:20], wanted, index.frequent)
    bounds, blocks = shard.bounds(query), np.arange(shard.single.shape[1])
    single = shard.single[query.one] + shard.single[query.two]
    assert (bounds <= single).all() and bounds.sum() < .9 * single.sum()
    unit, block = np.nonzero(np.ones(bounds.shape))
    score = shard.add(query, unit, block)
    assert all(score[b * ranked.BLOCK:(b + 1) * ranked.BLOCK].max() <= bounds[:, b].sum() for b in blocks)


def test_empty_tables(spark):
    docs, items = "doc_id long, text string", "item_id long, text string"
    empty = build_index(spark.createDataFrame([], docs), run_dir(spark, "index"))
    assert search(empty, spark.createDataFrame([(1, "a")], items)).collect() == []
    index = build_index(spark.createDataFrame([(1, "a")], docs), run_dir(spark, "index"))
    assert search(index, spark.createDataFrame([], items)).collect() == []
