"""Cell history, feed mirror, consumer lag and window alerts against sequential models."""

import datetime as dt
import json
import os
import re

import pytest

from conftest import read_rows
from helpers import BASE, log_df
import model
from tributary.operators import lag, state
from tributary.plans import cdc, jobs, logs
from tributary.session import configure
from tributary.streaming.mirror import FeedMirror


def history(changes):
    """Open and closed periods of every cell, change by change."""
    now, out = {}, []
    for c in changes:
        at = (c["partition"], c["offset"], c["env"]["op_ts"])
        for col, val in model.written(c).items():
            cell = (c["row_key"], col)
            if cell not in now or now[cell][0] != val:
                if cell in now:
                    out.append((*cell, *now[cell], *at))
                now[cell] = (val, *at)
    return sorted(out + [(*cell, *period, None, None, None) for cell, period in now.items()], key=str)


@pytest.mark.parametrize("width", [3, 1 << 18])
def test_history_equals_model(spark, odd, width):
    changes = model.valid(model.records(read_rows(odd, "change_log")))
    rows = state.cell_history(cdc.valid(spark, odd), width).collect()
    got = sorted(((r.row_key, r.col, r.val, r.from_partition, r.from_offset, r.from_ts, r.to_partition, r.to_offset, r.to_ts)
                  for r in rows), key=str)
    assert got == history(changes)
    assert {(r.row_key, r.col): r.val for r in rows if r.to_offset is None} == model.wide_state(changes)


def mirrored(records):
    """Apply usable changes in source order; ``records`` are distinct changes."""
    number, tables, usable = re.compile("(0|[1-9][0-9]*)", re.ASCII), {}, []
    for r in records:
        place = [r["op_offset"], r["op_partition"]]
        if r["record"].get("seq_no") is not None and all(number.fullmatch(x) and int(x) < 2**63 for x in place):
            usable.append((*map(int, place), r))
    for *_, r in sorted(usable, key=lambda u: u[:2]):
        row = (r["op_topic"], r["record"]["seq_no"])
        if r["record"].get("DELETE_FLAG") == "true":
            tables.pop(row, None)
        else:
            tables.setdefault(row, {}).update({k: v for k, v in r["record"].items()
                                               if k not in ("DELETE_FLAG", "op_time", *model.LINEAGE)})
    return {(*row, col): val for row, cells in tables.items() for col, val in cells.items()}


def test_mirror_equals_model(spark, odd):
    want = mirrored([r.asDict() for r in cdc.cdc_feed_deduplicated(spark, odd).collect()])
    got = {(r.op_topic, r.seq_no, r.col): r.val for r in jobs.job_feed_mirror(spark, odd).collect()}
    assert got == want and got


def test_mirror_of_replayed_changes(spark, tmp_path):
    """Changes made up for the test: an insert, an update and a delete, replayed after a new insert."""
    configure(spark)

    def record(feed_offset, offset, **fields):
        value = {"seq_no": "7", "op_topic": "t", "op_partition": "0", "op_offset": str(offset), "op_time": str(feed_offset), **fields}
        return (b"7", json.dumps(value).encode(), "feed", 0, feed_offset, BASE)
    old = [record(0, 8, a="x", b="y"), record(1, 9, a="z"), record(2, 10, DELETE_FLAG="true")]
    new = [record(3, 11, b="new", c=None)]
    again = [(*r[:4], r[4] + 10, r[5]) for r in old] + [record(20, "011", a="bad"), record(21, 12, seq_no=None)]
    mirror = FeedMirror(spark, str(tmp_path), save_every=2)
    seen = []
    for number, batch in enumerate([old, again[:3], new, again]):
        mirror.process_batch(log_df(spark, batch), number)
        seen.append({r.col: r.val for r in mirror.table().collect()})
    after = {"seq_no": "7", "b": "new", "c": None}
    assert seen == [{}, {}, after, after]
    assert mirror.aside.read().count() == 2


def test_lag_equals_direct_count(spark, odd):
    records = {}
    for name in ("change_log", "metric_log", "flight_log"):
        for r in read_rows(odd, name):
            records.setdefault((r["topic"], r["partition"]), {})[r["offset"]] = r["timestamp"]
    commits, pairs = {}, set()
    for r in read_rows(odd, "consumer_offsets"):
        key = (r["group_id"], r["topic"], r["partition"])
        pairs.add(key[:2])
        commits[key] = max(commits.get(key, (dt.datetime.min, 0)), (r["commit_time"].replace(tzinfo=None), r["committed_offset"]))
    keys = set(commits) | {(g, t, p) for g, t in pairs for topic, p in records if topic == t}
    want = []
    for g, t, p in keys:
        start, held = commits.get((g, t, p), (None, None))[1], records.get((t, p), {})
        unread = [at for o, at in held.items() if start is None or o >= start]
        want.append((g, t, p, start, max(held) + 1 if held else None, len(unread), min(unread).replace(tzinfo=None) if unread else None))
    assert sorted(map(tuple, logs.consumer_lag(spark, odd).collect()), key=str) == sorted(want, key=str)


def test_lag_across_chunks(spark):
    width = lag.CHUNK
    rows = [(None, None, "t", 0, o, BASE + dt.timedelta(seconds=o % 1000)) for o in (5, width - 1, width - 1, width, 3 * width + 2)]
    commits = [("g", "t", 0, width - 1, BASE), ("g", "t", 0, 1, BASE - dt.timedelta(1)), ("h", "t", 4, 9, BASE), ("i", "t", 0, 4 * width, BASE)]
    schema = "group_id string, topic string, partition int, committed_offset long, commit_time timestamp"
    got = {(r.group_id, r.partition): (r.committed_offset, r.end_offset, r.unread) for r in
           lag.consumer_lag(spark.createDataFrame(commits, schema), log_df(spark, rows)).collect()}
    end = 3 * width + 3
    assert got == {("g", 0): (width - 1, end, 3), ("h", 0): (None, end, 4), ("h", 4): (9, None, 0), ("i", 0): (4 * width, end, 0)}


def test_topics_keep_to_themselves(spark, odd):
    got, raw = {}, read_rows(odd, "change_log")
    for r in jobs.job_cdc_replicate_topics(spark, odd).collect():
        got.setdefault(r.target, {})[(r.row_key, r.col)] = r.val
    for topic, fields in (("test", ("seq_no", "is_hit", "is_hit2")), ("test_his", ("seq_no", "status", "amount"))):
        changes = model.valid(model.records(raw, topic))
        assert got[topic] == model.wide_state(changes)
        assert got[f"{topic}_index"] == model.doc_state(changes, fields)[0]
