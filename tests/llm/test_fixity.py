"""The audit against a direct comparison of all records."""

import random

from tributary.llm.fixity import audit


def test_finds_every_difference(spark):
    """Records and their damage are made up for the test."""
    rng, ours, theirs, want = random.Random(1), [], [], set()
    for archive in ["a", "b", "", "same"]:
        at = 0
        for _ in range(400):
            record = rng.randbytes(rng.choice([0, 20, 3000])) if rng.random() > .01 else None
            kind = rng.choices(["same", "damaged", "missing", "extra"], [300, 3, 2, 2])[0] if archive != "same" else "same"
            if kind != "extra":
                ours.append((archive, at, record, "x"))
            if kind != "missing":
                theirs.append((archive, at, (record or b"") + b"!" if kind == "damaged" else record, "x"))
            if kind != "same":
                want.add((archive, at, kind))
            at += len(record or b"") + rng.choice([1, 50_000])
    ours += [ours[0], (None, 1, b"x", "x"), ("a", None, b"x", "x")]
    schema = "archive string, offset long, record binary, state string"
    left, right = spark.createDataFrame(ours, schema), spark.createDataFrame(theirs, schema)
    assert {tuple(r) for r in audit(left, right).collect()} == want
    assert audit(left, left).collect() == []
    assert audit(left.limit(0), right.limit(0)).collect() == []
    assert {r.state for r in audit(left, right.limit(0)).collect()} == {"missing"}
