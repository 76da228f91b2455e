"""Source targets against a step-by-step resharing, and the mix against its budget."""

import random

import pytest

from tributary.llm.mixing import mix_sources, source_targets


def reshare(sizes, weights, share, most):
    """Targets by repeated resharing of what exceeds the limits."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, target = share * sum(sizes.values()), set(names), {}
    while open_:
        total = sum(weight[s] for s in open_)
        full = [s for s in open_ if left * weight[s] / total > most * sizes[s]]
        if not full:
            target |= {s: left * weight[s] / total for s in open_}
            break
        for s in full:
            target[s] = most * sizes[s]
            open_.discard(s)
        left = share * sum(sizes.values()) - sum(target.values())
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_resharing(spark, seed):
    rng = random.Random(seed)
    sizes = {s: rng.choice([0, 3, 50, 700, 9000]) + rng.randrange(9) for s in ["a", "B", "é", "", "zz", None, "c"][seed:]}
    rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"),
                          (5, 2, 1), 1.5, 2.0).collect()
    want = reshare(sizes, (5, 2, 1), 1.5, 2.0)
    assert {r.source: r.target for r in rows} == pytest.approx(want)


def test_mix_meets_budgets(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(["w"] * rng.choice([0, 1, 5, 60])), rng.choice(["a", "a", "a", "b", None]), 1, 2.0) for i in range(600)]
    rows += [(601, None, "a", 1, 2.0), (602, "x\x0by　z", "c", 1, 2.0), (603, None, "empty", 1, 2.0), (603, None, "empty", 1, 2.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int, target double")
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    for source in {r.source for r in got}:
        mine = [r for r in got if r.source == source]
        assert sum(r.size for r in mine) == mine[0].source_size
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= max(r.size for r in mine) / 2
        assert all(r.taken <= 2 * r.size for r in mine)
    again = {(r.doc_id, r.times) for r in mix_sources(docs.repartition(7)).collect()}
    assert again == {(r.doc_id, r.times) for r in got}


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
