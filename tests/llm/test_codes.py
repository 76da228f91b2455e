"""Vector codes against plain Lloyd rounds that compare every part with every entry."""

import hashlib
import math
import random

import numpy as np
import pytest

from tributary.llm.codes import compress_vectors, fingerprint, reassign, with_label_error


def plain(rows, parts, entries, rounds, scale):
    """Codes and errors by full scans in Python numbers, and the codebooks' fingerprint."""
    good = [(i, label, [math.floor(scale * x) for x in v]) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    size = -(-max(len(v) for *_, v in good) // parts)
    cut = [[(v + [0] * parts * size)[p * size:(p + 1) * size] for p in range(parts)] for *_, v in good]
    order = sorted(range(len(good)), key=lambda n: (good[n][0] is None, good[n][0] or 0, good[n][2]))
    books = [[cut[n][p] for n in order[:entries]] for p in range(parts)]
    for turn in range(rounds + 1):
        found = [[min((sum((a - b) ** 2 for a, b in zip(part, e)), n) for n, e in enumerate(books[p]))
                  for p, part in enumerate(row)] for row in cut]
        if turn < rounds:
            for p in range(parts):
                for n in range(len(books[p])):
                    mine = [row[p] for row, at in zip(cut, found) if at[p][1] == n]
                    if mine:
                        books[p][n] = [sum(x) // len(mine) for x in zip(*mine)]
    text = ",".join(str(x) for book in books for e in book for x in e)
    return (sorted(((i is None, i or 0), label or -1, bytes(n for _, n in at).hex(), sum(d for d, _ in at))
                   for (i, label, _), at in zip(good, found)), hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("seed,n,width,rounds", [(1, 400, 8, 2), (2, 60, 7, 5), (3, 3, 4, 1)])
def test_equals_plain_rounds(spark, seed, n, width, rounds):
    rng = random.Random(seed)
    rows = [(i, [rng.choice([0.0, .25, rng.gauss(0, 1)]) for _ in range(width)], rng.choice([1, 2, None])) for i in range(n)]
    rows += [(5000, None, 1), (5001, [None] * width, 1), (-1, [math.nan] * width, 1), (-2, [math.inf] * width, 2),
             (None, [.5] * width, 2), (7000, [1.0], 1), rows[0], rows[0]]
    rng.shuffle(rows)
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<float>, label int, v string, entry int")
    codes, books = compress_vectors(table, parts=4, entries=8, rounds=rounds, scale=16)
    got = sorted(((r.vec_id is None, r.vec_id or 0), r.label or -1, bytes(r.code).hex(), r.error) for r in codes.collect())
    # The table stores single precision.
    single = [(i, v and [x if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    assert (got, fingerprint(books)) == plain(single, 4, 8, rounds, 16)


def test_resting_entries_count_by_stored_distance():
    """The stored distance of the second part is made up: a full comparison would find 4."""
    parts, book = np.array([[0], [10], [4]]), np.array([[0], [8], [6]])
    moved = np.array([False, False, True])
    entry, away = reassign(parts, book, moved, np.array([0, 1, 2]), np.array([0, 16, 99]))
    assert (entry.tolist(), away.tolist()) == ([0, 1, 2], [0, 16, 4])
    entry, away = reassign(parts, book, moved, np.array([0, 1, 2]), np.array([0, 17, 99]))
    assert (entry.tolist(), away.tolist()) == ([0, 2, 2], [0, 16, 4])


def test_label_errors_and_empty_table(spark):
    rows = [(i, [float(i % 5), 1.0], None if i % 3 else i % 2) for i in range(40)]
    schema = "vec_id long, embedding array<float>, label int"
    codes, _ = compress_vectors(spark.createDataFrame(rows, schema), parts=2, entries=3)
    got, sums = with_label_error(codes).collect(), {}
    for r in got:
        sums[r.label] = sums.get(r.label, 0) + r.error
    assert len(got) == 40 and all(r.label_error == sums[r.label] for r in got)
    codes, books = compress_vectors(spark.createDataFrame([], schema))
    assert with_label_error(codes).collect() == [] and books.size == 0
