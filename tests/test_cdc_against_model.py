"""Change-capture jobs over whole tables compared with the sequential model."""

import pytest

from conftest import read_rows
import model
from tributary.plans import cdc


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    import os
    d = os.path.join(data_root, request.param)
    recs = model.records(read_rows(d, "change_log"))
    return d, recs, model.valid(recs)


def test_rejects_match(spark, case):
    d, recs, _ = case
    got = {(r.partition, r.offset): r.reason for r in cdc.cdc_rejects(spark, d).collect()}
    want = {(r["partition"], r["offset"]): r["reason"] for r in recs if r["reason"]}
    assert got == want


def test_decode_images_match(spark, case):
    d, recs, _ = case
    rows = cdc.cdc_decode(spark, d).collect()
    assert len(rows) == len(recs)
    by_pos = {(r["partition"], r["offset"]): r for r in recs}
    for r in rows:
        m = by_pos[(r.partition, r.offset)]
        assert r.reason == m["reason"]
        env = m["env"]
        if env is None:
            assert r.op_type is None and r.before is None and r.after is None
            continue
        assert (r.table, r.op_type, r.op_ts, r.current_ts, r.pos) == tuple(
            env[k] for k in ("table", "op_type", "op_ts", "current_ts", "pos"))
        assert r.before == env["before"] and r.after == env["after"]
        assert r.key == m["key"]


def test_wide_state_matches(spark, case):
    d, _, changes = case
    got = {(r.row_key, r.col): r.val for r in cdc.cdc_wide_state(spark, d).collect()}
    assert got == model.wide_state(changes)


def test_doc_state_and_missing(spark, case):
    d, _, changes = case
    want_docs, want_missing = model.doc_state(changes)
    got_docs = {(r.doc_id, r.field): r.value for r in cdc.cdc_doc_state(spark, d).collect()}
    assert got_docs == want_docs
    got_missing = sorted((r.partition, r.offset, r.doc_id, r.op_type)
                         for r in cdc.cdc_document_missing(spark, d).collect())
    assert got_missing == sorted(want_missing)


def test_flatten_matches(spark, case):
    d, _, changes = case
    got = {(r.partition, r.offset, r.field): r.value for r in cdc.cdc_flatten(spark, d).collect()}
    want = {(c["partition"], c["offset"], f): v for c in changes for f, v in model.flat(c).items()}
    assert got == want


def test_flatten_carry_matches(spark, case):
    d, _, changes = case
    got = {(r.partition, r.offset, r.field): r.value for r in cdc.cdc_flatten_carry(spark, d).collect()}
    assert got == model.carry(changes)


def test_lookup_enrich_matches(spark, case):
    d, _, changes = case
    got = {(r.partition, r.offset, r.field): r.value for r in cdc.cdc_lookup_enrich(spark, d).collect()}
    assert got == model.enrich(changes)


def test_is_deleted_matches(spark, case):
    d, _, changes = case
    last = {}
    for c in changes:
        last[c["row_key"]] = (c["op"], c["offset"])
    got = {r.row_key: (r.last_op, r.last_offset, r.is_deleted) for r in cdc.cdc_is_deleted(spark, d).collect()}
    assert got == {k: (op, off, op == "D") for k, (op, off) in last.items()}


def test_compact_equals_whole_fold(spark, case):
    d, _, changes = case
    got = {(r.row_key, r.col): (r.val, r.last_partition, r.last_offset)
           for r in cdc.cdc_wide_state_compact(spark, d).collect()}
    want = model.wide_state(changes)
    assert {k: v[0] for k, v in got.items()} == want
    last = {}
    for c in changes:
        for col in model.written(c):
            last[(c["row_key"], col)] = (c["partition"], c["offset"])
    assert {k: v[1:] for k, v in got.items()} == last


def test_doc_body_and_actions(spark, case):
    d, _, changes = case
    got = {(r.partition, r.offset, r.field): r.value for r in cdc.cdc_doc_body(spark, d).collect()}
    want = {(c["partition"], c["offset"], f): v for c in changes for f, v in model.body(c).items()}
    assert got == want
    acts = {(r.partition, r.offset): (r["index"], r.doc_id, r.action) for r in cdc.cdc_doc_actions(spark, d).collect()}
    assert acts == {(c["partition"], c["offset"]): ("test_index", c["row_key"], "index" if c["op"] == "I" else "update")
                    for c in changes}


def test_hot_keys(spark, case):
    d, _, changes = case
    counts = {}
    for c in changes:
        counts[c["row_key"]] = counts.get(c["row_key"], 0) + 1
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:20]
    got = [(r.rank, r.row_key, r.changes) for r in cdc.cdc_hot_keys(spark, d).orderBy("rank").collect()]
    assert got == [(i + 1, k, n) for i, (k, n) in enumerate(want)]


@pytest.mark.parametrize("width", [7, 50])
def test_small_chunks_equal_model(spark, odd, width):
    from tributary.operators import cdc as ops
    from tributary.operators import state
    recs = model.records(read_rows(odd, "change_log"))
    changes = model.valid(recs)
    valid = cdc.once(cdc.valid(spark, odd))
    got = {(r.partition, r.offset, r.field): r.value
           for r in state.lookup_enrich(valid, chunk_width=width).where("field != 'op_time'").collect()}
    assert got == model.enrich(changes)
    got = {(r.partition, r.offset, r.field): r.value
           for r in state.flatten_carry(valid, chunk_width=width).collect()}
    assert got == model.carry(changes)
    _, missing = model.doc_state(changes)
    got = sorted((r.partition, r.offset, r.doc_id, r.op_type)
                 for r in state.document_missing(ops.doc_actions(valid), chunk_width=width).collect())
    assert got == sorted(missing)
