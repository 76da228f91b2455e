"""Remaining jobs checked against brute-force computations over the whole tables."""

import datetime as dt
import json
import math
import os
import struct

import pytest

from conftest import read_rows
import model
from tributary.plans import cdc, jobs, metrics, store


@pytest.fixture(scope="module")
def odd_changes(odd):
    recs = model.records(read_rows(odd, "change_log"))
    return recs, model.valid(recs)


def _hour(ts):
    return ts.astimezone(dt.timezone.utc).replace(minute=0, second=0, microsecond=0, tzinfo=None)


def _naive(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def test_op_counts_hourly(spark, odd, odd_changes):
    _, changes = odd_changes
    want = {}
    for c in changes:
        k = (_hour(c["timestamp"]), c["op"])
        n, keys = want.get(k, (0, set()))
        keys.add(c["row_key"])
        want[k] = (n + 1, keys)
    got = {(_naive(r.hour_start), r.op_type): (r.changes, r.keys) for r in cdc.cdc_op_counts_hourly(spark, odd).collect()}
    assert got == {k: (n, len(s)) for k, (n, s) in want.items()}


def test_changed_keys_within_tolerance(spark, sf001):
    changes = model.valid(model.records(read_rows(sf001, "change_log")))
    exact = {}
    for c in changes:
        exact.setdefault(_hour(c["timestamp"]), set()).add(c["row_key"])
    got = {_naive(r.hour_start): r.approx_keys for r in cdc.cdc_changed_keys_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    for h, keys in exact.items():
        assert abs(got[h] - len(keys)) <= 0.05 * len(keys)


def _exact_quantile(values, q):
    s = sorted(values)
    need = q * len(s)
    for i, v in enumerate(s):
        if i + 1 >= need:
            return v
    return s[-1]


def _close(a, b, tol):
    return abs(a - b) <= tol * abs(b) + 1e-9


def test_commit_lag_quantiles(spark, sf001):
    changes = model.valid(model.records(read_rows(sf001, "change_log")))
    lags = {}
    for c in changes:
        try:
            op = dt.datetime.strptime(c["env"]["op_ts"], "%Y-%m-%d %H:%M:%S.%f").replace(tzinfo=dt.timezone.utc)
        except (TypeError, ValueError):
            continue
        lags.setdefault(_hour(c["timestamp"]), []).append((c["timestamp"] - op) / dt.timedelta(milliseconds=1))
    got = {_naive(r.hour_start): r for r in cdc.cdc_commit_lag_quantiles_approx(spark, sf001).collect()}
    assert set(got) == set(lags)
    for h, v in lags.items():
        assert got[h].n == len(v)
        assert _close(got[h].p50, _exact_quantile(v, 0.5), 0.02)
        assert _close(got[h].p99, _exact_quantile(v, 0.99), 0.02)


def test_hot_keys_approx(spark, sf001):
    changes = model.valid(model.records(read_rows(sf001, "change_log")))
    counts = {}
    for c in changes:
        counts[c["row_key"]] = counts.get(c["row_key"], 0) + 1
    total = len(changes)
    got = {r.row_key: r.share for r in cdc.cdc_hot_keys_approx(spark, sf001).collect()}
    for k, n in counts.items():
        if n / total >= 0.01:
            assert k in got and _close(got[k], n / total, 0.05)
        if n / total < 0.005:
            assert k not in got


def test_num_quantiles(spark, sf001):
    rows = metrics.metric_input(spark, sf001).where("id IS NOT NULL AND num IS NOT NULL").collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r.id, []).append(r.num)
    got = {r.id: r for r in metrics.metric_num_quantiles_approx(spark, sf001).collect()}
    assert set(got) == set(by_id)
    for i, v in by_id.items():
        assert got[i].n == len(v)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _close(getattr(got[i], name), _exact_quantile(v, q), 0.02)


def test_window_collect_keyed(spark, odd, odd_changes):
    _, changes = odd_changes
    want = {}
    for c in changes:
        epoch = c["timestamp"].timestamp()
        start = dt.datetime.fromtimestamp(epoch // 20 * 20, dt.timezone.utc).replace(tzinfo=None)
        want.setdefault((c["partition"], start), []).append(c["offset"])
    got = {(r.partition, _naive(r.window_start)): (r.n, list(r.offsets))
           for r in cdc.window_collect_keyed(spark, odd).collect()}
    assert got == {k: (len(v), sorted(v)) for k, v in want.items()}


def test_row_key_list(spark, odd):
    recs = model.records(read_rows(odd, "change_log"))
    want = {}
    for r in recs:
        if r["reason"] in (None, "missing_key"):
            env = r["env"]
            image = env["before"] if env["op_type"] == "D" else env["after"]
            parts = [image.get("branch_code"), image.get("seq_no")]
            want[(r["partition"], r["offset"])] = None if None in parts else "_".join(parts)
    got = {(r.partition, r.offset): r.row_key for r in cdc.cdc_row_key(spark, odd).collect()}
    assert got == want


def test_keyed_log_sink_and_bulk_export(spark, odd, odd_changes):
    _, changes = odd_changes
    sink = {(r.src_partition, r.src_offset): r for r in cdc.keyed_log_sink(spark, odd).collect()}
    assert len(sink) == len(changes)
    for c in changes:
        r = sink[(c["partition"], c["offset"])]
        obj = json.loads(r.value)
        assert r.topic == "my-topic"
        assert r.key == obj["seq_no"] == model.sentinel(c["image"]["seq_no"])
        assert {k: v for k, v in obj.items() if k != "op_time"} == model.flat(c)
    lines = cdc.cdc_bulk_export(spark, odd).orderBy("offset", "partition", "seq").collect()
    assert len(lines) == 2 * len(changes)
    for meta, src, c in zip(lines[0::2], lines[1::2], changes):
        action = json.loads(meta.line)
        kind = "index" if c["op"] == "I" else "update"
        assert action == {kind: {"_index": "test_index", "_id": c["row_key"]}}
        body = json.loads(src.line)
        assert (body if kind == "index" else body["doc"]) == model.body(c)


def test_wide_state_at_commit(spark, odd, odd_changes):
    _, changes = odd_changes
    commits = {}
    for r in read_rows(odd, "consumer_offsets"):
        if r["group_id"] == "test" and r["topic"] == "test":
            best = commits.get(r["partition"])
            if best is None or (r["commit_time"], r["committed_offset"]) > best:
                commits[r["partition"]] = (r["commit_time"], r["committed_offset"])
    upto = [c for c in changes if c["partition"] in commits and c["offset"] < commits[c["partition"]][1]]
    got = {(r.row_key, r.col): r.val for r in cdc.cdc_wide_state_at_commit(spark, odd).collect()}
    assert got == model.wide_state(upto)


def test_backfill_returns_documents(spark, odd, odd_changes):
    _, changes = odd_changes
    docs, _ = model.doc_state(changes)
    got = {(r.doc_id, r.field): r.value for r in jobs.job_cdc_backfill(spark, odd).collect()}
    assert got == docs


def _be(kind, v):
    return struct.pack({"int": ">i", "long": ">q", "float": ">f", "double": ">d"}[kind], v)


def test_cell_export_bytes(spark, odd):
    rows = read_rows(odd, "typed_rows")
    want = {}
    for r in rows:
        k = str(r["row_id"])
        for col, kind in [("row_id", "long"), ("int1", "int"), ("long1", "long"), ("float1", "float"),
                          ("double1", "double"), ("string1", None)]:
            v = r[col]
            if v is None:
                continue
            want[(k, col)] = v.encode("utf-8") if kind is None else _be(kind, v)
    got = {(r.row_key, r.qualifier): bytes(r.value) for r in store.keyed_cell_export(spark, odd).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        if k[1] in ("float1", "double1"):
            fmt = ">f" if k[1] == "float1" else ">d"
            a, b = struct.unpack(fmt, got[k])[0], struct.unpack(fmt, v)[0]
            assert (math.isnan(a) and math.isnan(b)) or got[k] == v
        else:
            assert got[k] == v


def test_store_latest_cells(spark, odd):
    rows = read_rows(odd, "store_cells")
    latest, versions = {}, {}
    for r in rows:
        key = (r["row_key"], r["family"], r["qualifier"])
        if key not in latest or r["version"] > latest[key][0]:
            latest[key] = (r["version"], r["value"])
        versions[key] = versions.get(key, 0) + 1
    want = {}
    for (rk, fam, q), (_, v) in latest.items():
        cells, n = want.get((rk, fam), ({}, 0))
        cells[q] = v
        want[(rk, fam)] = (cells, n + versions[(rk, fam, q)])
    got = {(r.row_key, r.family): (dict(r.cells), r.n_versions) for r in store.store_latest_cells(spark, odd).collect()}
    assert got == want


def test_orc_schema_matches_typed_rows(spark, odd):
    got = [(r.position, r.name, r.type) for r in store.orc_schema(spark, odd).orderBy("position").collect()]
    src = spark.read.parquet(os.path.join(odd, "typed_rows.parquet")).schema
    assert got == [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(src.fields)]
    assert [t for _, _, t in got][-4:] == ["decimal(5,2)", "array<int>", "map<string,array<int>>", "struct<x:int>"]


def test_json_encode_and_project(spark, odd):
    rows = {(r.partition, r.offset): r for r in metrics.metric_input(spark, odd).collect()}
    enc = {(r.partition, r.offset): json.loads(r.json) for r in metrics.json_encode(spark, odd).collect()}
    assert set(enc) == set(rows)
    for k, r in rows.items():
        assert enc[k] == {f: getattr(r, f) for f in ("id", "num", "ts", "timestampOp") if getattr(r, f) is not None}
    proj = {(r.partition, r.offset): json.loads(r.body) for r in metrics.json_project(spark, odd).collect()}
    for k, r in rows.items():
        num = None if r.num is None else (r.num + 1 if r.num != 2 ** 63 - 1 else -2 ** 63)
        assert proj[k] == {f: v for f, v in (("id", r.id), ("num", num)) if v is not None}


def test_window_collect_global(spark, odd):
    rows = metrics.metric_input(spark, odd).collect()
    want = {}
    for r in rows:
        epoch = r.timestamp.replace(tzinfo=dt.timezone.utc).timestamp() if r.timestamp.tzinfo is None else r.timestamp.timestamp()
        start = dt.datetime.fromtimestamp(epoch // 10 * 10, dt.timezone.utc).replace(tzinfo=None)
        want.setdefault(start, []).append((r.partition, r.offset))
    got = {_naive(r.window_start): (r.n, [(p.partition, p.offset) for p in r.positions])
           for r in metrics.window_collect_global(spark, odd).collect()}
    assert got == {k: (len(v), sorted(v)) for k, v in want.items()}


def test_image_views(spark, odd, odd_changes):
    _, changes = odd_changes
    img = {(r.partition, r.offset, r.col): r.value for r in cdc.cdc_row_image(spark, odd).collect()}
    assert img == {(c["partition"], c["offset"], k): v for c in changes for k, v in c["image"].items()}
    sen = {(r.partition, r.offset, r.col): r.value for r in cdc.cdc_null_sentinel(spark, odd).collect()}
    assert sen == {(c["partition"], c["offset"], k): model.sentinel(v) for c in changes for k, v in c["image"].items()}
    soft = {(r.partition, r.offset, r.col): r.value for r in cdc.cdc_soft_delete(spark, odd).collect()}
    assert soft == {(c["partition"], c["offset"], k): v for c in changes for k, v in model.written(c).items()}


def test_batch_explode_and_doc_append(spark, odd):
    exploded = metrics.batch_explode(spark, odd).collect()
    rows = metrics.metric_input(spark, odd).collect()
    assert sorted((r.partition, r.offset) for r in exploded) == sorted((r.partition, r.offset) for r in rows)
    docs = metrics.doc_append(spark, odd)
    assert docs.count() == len(rows)
    assert docs.select("index").distinct().collect()[0][0] == "test_index"


def test_reject_summary_and_row_view(spark, odd, odd_changes):
    recs, changes = odd_changes
    want = {}
    for r in recs:
        if r["reason"]:
            k = (_hour(r["timestamp"]), r["reason"])
            want[k] = want.get(k, 0) + 1
    by_pos = {(c["partition"], c["offset"]): c for c in changes}
    _, missing = model.doc_state(changes)
    for p, o, _, _ in missing:
        k = (_hour(by_pos[(p, o)]["timestamp"]), "document_missing")
        want[k] = want.get(k, 0) + 1
    got = {(_naive(r.hour_start), r.reason): r.records for r in cdc.cdc_reject_summary(spark, odd).collect()}
    assert got == want
    rows = {}
    for (k, col), v in model.wide_state(changes).items():
        rows.setdefault(k, {})[col] = v
    got = {r.row_key: (dict(r.cells), r.n_cells) for r in cdc.cdc_wide_state_rows(spark, odd).collect()}
    assert got == {k: (v, len(v)) for k, v in rows.items()}
