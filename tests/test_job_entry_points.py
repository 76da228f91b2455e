"""The runnable streaming jobs and hooks, checked against direct computations."""

import json

import pytest

from conftest import read_rows
import model
from tributary.plans import cdc, jobs, metrics


@pytest.fixture(scope="module")
def expected(odd):
    changes = model.valid(model.records(read_rows(odd, "change_log")))
    return changes, model.wide_state(changes)


def test_restart_job_equals_wide_state(spark, odd, expected):
    _, wide = expected
    got = {(r.row_key, r.col): r.val for r in jobs.job_cdc_replicate_restart(spark, odd).collect()}
    assert got == wide


def test_fanout_counts_every_output(spark, odd, expected):
    changes, wide = expected
    rows = {(r.batch_id, r.output): r.rows for r in jobs.multi_sink_fanout(spark, odd).collect()}
    assert rows[(0, "cells")] == len(wide)          # folded before they are written
    assert rows[(0, "feed")] == len(changes)
    rejects = len(cdc.cdc_rejects(spark, odd).collect()) + len(cdc.cdc_document_missing(spark, odd).collect())
    assert rows[(0, "rejects")] == rejects


def test_checkpoint_resume_state(spark, odd, expected):
    _, wide = expected
    got = jobs.checkpoint_resume(spark, odd).collect()
    assert {(r.key, r.col): r.value for r in got if r.table == "wide_row"} == wide
    upsert = {r.id: r for r in jobs.job_metric_fanout(spark, odd).collect()}
    resumed = {}
    for r in got:
        if r.table == "metric_upsert":
            resumed.setdefault(r.key, {})[r.col] = r.value
    assert set(resumed) == set(upsert)
    for k, cols in resumed.items():
        assert cols["num"] == (None if upsert[k].num is None else str(upsert[k].num))
        assert cols["ts"] == upsert[k].ts


def test_console_prints_every_record(spark, odd):
    rows = {(r.partition, r.offset): r for r in metrics.metric_input(spark, odd).collect()}
    lines = [json.loads(r.value) for r in jobs.console_sink(spark, odd).collect()]
    assert len(lines) == len(rows)
    for obj in lines:
        r = rows[(obj["partition"], obj["offset"])]
        assert obj.get("id") == r.id and obj.get("num") == r.num


def test_batch_hook_sees_every_row(spark, odd):
    out = jobs.batch_process(spark, odd).collect()
    n = metrics.metric_input(spark, odd).count()
    assert sum(r.rows for r in out if r.kind == "batch") == n
    assert sum(r.rows for r in out if r.kind == "total") == n


def test_window_apply_matches_grouping(spark, odd, expected):
    import datetime as dt
    changes, _ = expected
    want = {}
    for c in changes:
        start = dt.datetime.fromtimestamp(c["timestamp"].timestamp() // 20 * 20, dt.timezone.utc).replace(tzinfo=None)
        n, first, ops = want.get((c["partition"], start), (0, None, set()))
        if first is None or c["offset"] < first[0]:
            first = (c["offset"], c["row_key"])
        want[(c["partition"], start)] = (n + 1, first, ops | {c["op"]})
    got = {(r.partition, r.window_start): (r.n, (r.first_offset, r.first_row_key), r.ops)
           for r in jobs.window_apply(spark, odd).collect()}
    assert got == {k: (n, f, "".join(sorted(o))) for k, (n, f, o) in want.items()}
