"""Items that meet at common keys."""

import numpy as np
import pytest

from tributary.llm import shared_keys


def even():
    """Items are close whose sizes differ by one at most."""
    return lambda n, at, m, to: np.abs(n - m) <= 1


@pytest.mark.parametrize("part_keys", [2_000_000, 40])
def test_close_items_get_a_pivot_in_common(spark, monkeypatch, part_keys):
    """With little room, the items of frequent keys leave before all others are read."""
    monkeypatch.setattr(shared_keys, "PART_KEYS", part_keys)
    monkeypatch.setattr(shared_keys, "OFTEN", 20)
    rng = np.random.default_rng(1)
    ids, keys = np.arange(600), rng.integers(0, 1 << 63, 600, dtype=np.uint64)
    keys[:200], keys[200:500] = keys[0], np.repeat(keys[200:300], 3)
    sizes = rng.integers(1, 6, 600)
    rows = [r for at in np.array_split(rng.permutation(600), 12)
            for r in shared_keys.pack(ids[at], sizes[at], np.zeros(50, int), keys[at], 3).to_pylist()]
    packed = spark.createDataFrame([(r["part"], bytearray(r["postings"])) for r in rows], shared_keys.SCHEMA)
    pivots = {}
    for r in shared_keys.meet(packed, 3, even()).collect():
        pivots.setdefault(r.id, set()).add(r.pivot)
    for a in range(500):
        for b in range(a):
            if keys[a] == keys[b] and (a < 200 or abs(sizes[a] - sizes[b]) <= 1):
                assert pivots[a] & pivots[b]
    assert not pivots.keys() & set(range(500, 600))


def test_unknown_places_are_close_to_all(spark):
    key = np.full(2, 7, np.uint64)
    for place, met in ((0, 0), (-1, 2)):
        packed = shared_keys.pack(np.array([1, 2]), np.array([3, 9]), np.array([0, place]), key, 1).to_pylist()
        rows = spark.createDataFrame([(r["part"], bytearray(r["postings"])) for r in packed], shared_keys.SCHEMA)
        assert shared_keys.meet(rows, 1, even()).count() == met
