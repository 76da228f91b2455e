"""The shingle join against a brute-force comparison of all pairs."""

import random
import re

import pytest

from tributary.llm.jaccard import jaccard_components


def brute(rows, width, percent):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    low = {i: i for i, _ in rows}

    def top(i):
        while low[i] != i:
            i = low[i]
        return i

    for x in range(len(rows)):
        for y in range(x):
            both = len(sets[x] & sets[y])
            if both and 100 * both >= percent * len(sets[x] | sets[y]):
                a, b = sorted((top(rows[x][0]), top(rows[y][0])))
                low[b] = a
    return sorted((i, len(s), top(i)) for (i, _), s in zip(rows, sets))


def family_rows(seed):
    """Texts made up for the test: random words, with families of edited copies."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(3000)]
    rows = []
    for _ in range(30):
        base = rng.choices(vocabulary, k=rng.choice([1, 2, 3, 5, 9, 12, 20, 40, 80, 150, 400]))
        for _ in range(rng.choice([1, 1, 3, 8])):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 60)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            if rng.random() < .3:
                copy = copy[:max(1, len(copy) - rng.randint(0, 1 + len(copy) // 12))]
            rows.append((len(rows) * 7 + 3, rng.choice([" ", "\n", " \t"]).join(copy)))
    rng.shuffle(rows)
    return rows + [(10_001, None), (10_002, ""), (10_003, " \n\t"), (10_004, "A b"), (10_005, "a B"),
                   (10_006, "a b c"), (10_007, "x " * 50_000), (10_008, "x " * 9)]


@pytest.mark.parametrize("seed,width,percent", [(1, 3, 90), (2, 3, 90), (3, 5, 80), (4, 1, 60)])
def test_equals_all_pairs(spark, seed, width, percent):
    rows = family_rows(seed)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows],
                                 "doc_id long, text string, component_id string, n_shingles int")
    got = sorted(map(tuple, jaccard_components(docs, width, percent).collect()))
    assert got == brute(rows, width, percent)


def test_large_regions_are_cut(spark, monkeypatch):
    from tributary.llm import regions
    monkeypatch.setattr(regions, "BLOCK_ITEMS", 3)
    rows = family_rows(5)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, jaccard_components(docs, 3, 90).collect())) == brute(rows, 3, 90)


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert jaccard_components(spark.createDataFrame([], schema)).collect() == []
    docs = spark.createDataFrame([(4, "a b c d e f"), (4, "a b c d e f"), (9, "A b c d e f"), (None, "a")], schema)
    assert sorted(map(tuple, jaccard_components(docs).collect())) == [(4, 2, 4), (4, 2, 4), (9, 2, 4)]


def test_sketches_never_hide_a_link():
    """Sets made up for the test, of sizes around the step from fixed to growing sketches."""
    import numpy as np
    import pyarrow as pa
    from tributary.llm.jaccard import SKETCH_BITS, _may_link, _sketches
    rng, sets = np.random.default_rng(2), []
    for size in (3, 200, 2 * SKETCH_BITS - 40, 2 * SKETCH_BITS + 1, 4 * SKETCH_BITS - 20, 9000):
        base = rng.integers(0, 1 << 63, 2 * size, dtype=np.uint64)
        sets += [set(base[:size].tolist()), set(base[size // 20:size + size // 20].tolist()), set(base[size:].tolist())]
    row = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    count = np.bincount(row)
    rows = pa.table({"weight": count, "sketch": pa.array(_sketches(row, np.concatenate([np.array(list(s), np.uint64) for s in sets]), count), pa.binary())})
    a, b = np.triu_indices(len(sets), 1)
    near, linked = _may_link(90)(rows)(a, b), [100 * len(sets[x] & sets[y]) >= 90 * len(sets[x] | sets[y]) for x, y in zip(a, b)]
    assert all(near[linked]) and sum(linked) >= 3 and near.sum() <= sum(linked) + 3


def test_sets_meet_at_rare_words(spark, monkeypatch):
    """Texts made up for the test: common words everywhere, and a few rare ones of their own."""
    from tributary.llm import jaccard
    steps, write, rng = {}, jaccard.write_step, random.Random(4)

    def written(df, path):
        steps[path.rsplit("/", 1)[1]] = out = write(df, path)
        return out

    monkeypatch.setattr(jaccard, "write_step", written)
    rows = []
    for i in range(400):
        text = rng.choices("abcdef", k=100)
        for k in range(5, 100, 20):
            text[k] = f"{i}-{k}"
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.component_id for r in jaccard_components(docs, 3, 90).collect()} == set(range(400))
    assert steps["met"].count() == 0
