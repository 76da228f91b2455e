"""Random change sequences: Spark folds and scans equal the sequential model,
whatever the row order, the redelivered copies or the partition count."""

import datetime as dt
import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st

import model
from helpers import log_df
from tributary.operators import cdc, state

KEYS = ["1", "2", " ", "0123", "123"]
VALUES = ["Y", "N", " ", "", "\t", None, " x "]
T0 = dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=dt.timezone.utc)

change = st.tuples(
    st.integers(0, 2),                          # log partition
    st.sampled_from(["I", "U", "D"]),
    st.sampled_from(KEYS),
    st.dictionaries(st.sampled_from(["is_hit", "is_hit2", "note"]), st.sampled_from(VALUES), max_size=3),
    st.integers(0, 30),                         # seconds since the previous record
)


def _build(seq):
    rows, next_offset, clock = [], {}, T0
    for part, op, key, fields, gap in seq:
        clock = clock + dt.timedelta(seconds=gap)
        off = next_offset.get(part, 0)
        next_offset[part] = off + 1
        image = {"seq_no": key, **fields}
        env = {"op_type": op, "before" if op == "D" else "after": image}
        rows.append({"key": key.encode(), "value": json.dumps(env).encode(), "topic": "test",
                     "partition": part, "offset": off, "timestamp": clock})
    return rows


@settings(max_examples=6, deadline=None)
@given(st.lists(change, min_size=1, max_size=40), st.integers(0, 2**16), st.sampled_from([1, 3, 7]))
def test_random_sequences(spark, seq, seed, parts):
    rows = _build(seq)
    rng = random.Random(seed)
    copies = rows + [r for r in rows if rng.random() < 0.2]   # redelivered copies
    rng.shuffle(copies)
    spark_rows = [(r["key"], r["value"], r["topic"], r["partition"], r["offset"], r["timestamp"]) for r in copies]
    log = log_df(spark, spark_rows).repartition(parts)
    changes = cdc.valid_changes(cdc.decode(log))
    once = changes.dropDuplicates(["partition", "offset"])
    want_changes = model.valid(model.records(rows))

    assert {(r.row_key, r.col): r.val for r in state.wide_state(changes).collect()} == model.wide_state(want_changes)
    docs, missing = model.doc_state(want_changes)
    actions = cdc.doc_actions(once)
    assert {(r.doc_id, r.field): r.value for r in state.doc_state(actions).collect()} == docs
    got_missing = sorted((r.partition, r.offset) for r in state.document_missing(actions, chunk_width=3).collect())
    assert got_missing == sorted((p, o) for p, o, _, _ in missing)
    assert {(r.partition, r.offset, r.field): r.value
            for r in state.lookup_enrich(once, chunk_width=3).where("field != 'op_time'").collect()} == model.enrich(want_changes)
    assert {(r.partition, r.offset, r.field): r.value
            for r in state.flatten_carry(once, chunk_width=3).collect()} == model.carry(want_changes)
