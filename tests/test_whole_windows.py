"""Windows reach user code once and whole, and numbers keep their text inside nested values."""

import datetime as dt

import pytest
from helpers import BASE, change, log_df

from tributary.operators import cdc, state
from tributary.operators import windows as win
from tributary.session import configure
from tributary.streaming.metric_jobs import MetricJob


def test_windows_cut_by_batches_reach_the_hook_once(spark, tmp_path):
    configure(spark)
    rows = [(p, o, f"k{o % 3}", o, "t", o, BASE + dt.timedelta(seconds=3 * o + p)) for p in (0, 1) for o in range(20)]
    columns = "partition int, offset long, id string, num long, ts string, timestampOp long, timestamp timestamp"
    job = MetricJob(spark, str(tmp_path), partitions=[0, 1], delay_seconds=0)
    # Copies of earlier rows come again in later batches.
    for number, batch in enumerate([rows[:7] + rows[20:25], rows[7:12] + rows[:4] + rows[25:40], rows[12:20] + rows[20:30]]):
        job.windowed(spark.createDataFrame(batch, columns), number)
    job.finish_windows()
    calls = [(r.window_start, r.n) for r in job.hooks.read().collect()]
    want = {}
    frame = spark.createDataFrame(rows, columns)
    for r in frame.select(win.window_start(frame["timestamp"], 10).alias("w")).collect():
        want[r.w] = want.get(r.w, 0) + 1
    assert sorted(calls) == sorted(want.items())
    assert {r.id: r.num for r in job.upserted().collect()} == {"k0": 18, "k1": 19, "k2": 17}


def test_a_partition_that_starts_late_loses_no_row(spark, tmp_path):
    """Partition 1 first appears in the second batch, and log times run backwards by up to a minute."""
    configure(spark)
    columns = "partition int, offset long, id string, num long, ts string, timestampOp long, timestamp timestamp"
    times = {0: [0, 50, 10, 70, 90, 40, 200, 210], 1: [5, 45, 12, 100, 60, 220, 170, 230]}
    rows = {p: [(p, o, "k", o, "t", o, BASE + dt.timedelta(seconds=s)) for o, s in enumerate(listed)] for p, listed in times.items()}
    job = MetricJob(spark, str(tmp_path), partitions=[0, 1], delay_seconds=60)
    for number, batch in enumerate([rows[0][:5], rows[0][5:] + rows[1][:3], rows[1][3:6], rows[1][6:]]):
        job.windowed(spark.createDataFrame(batch, columns), number)
    handed = sum(r.n for r in job.hook_results().collect())
    assert 0 < handed < 16                      # some windows close before the log ends
    job.finish_windows()
    starts = [r.window_start for r in job.hook_results().collect()]
    assert sum(r.n for r in job.hook_results().collect()) == 16 and len(starts) == len(set(starts))
    assert job.late.read().count() == 0
    with pytest.raises(ValueError):
        MetricJob(spark, str(tmp_path)).windowed(spark.createDataFrame(rows[0], columns), 0)


def test_rows_beyond_the_delay_are_listed(spark, tmp_path):
    configure(spark)
    columns = "partition int, offset long, id string, num long, ts string, timestampOp long, timestamp timestamp"
    job = MetricJob(spark, str(tmp_path), partitions=[0], delay_seconds=0)
    for o, second in enumerate([0, 100, 3]):
        job.windowed(spark.createDataFrame([(0, o, "k", o, "t", o, BASE + dt.timedelta(seconds=second))], columns), o)
    job.finish_windows()
    assert [r.offset for r in job.late.read().collect()] == [2]
    assert job.upserted().first().num == 2 and job.hook_results().count() == 2


def test_numbers_keep_their_text(spark):
    images = {'[1.50,2]': "[1.50,2]", '{"y":1.50,"b":"q 1, 2,"}': '{"y":1.50,"b":"q 1, 2,"}', "1e3": "1e3", '"7"': "7"}
    rows = [change(i, "I", None, raw=('{"op_type":"I","after":{"seq_no":"1","a":' + a + "}}").encode()) for i, a in enumerate(images)]
    got = cdc.decode(log_df(spark, rows)).orderBy("offset").collect()
    assert [r.after["a"] for r in got] == list(images.values())


def test_lineage_time_replaces_a_column_of_that_name(spark):
    changes = cdc.valid_changes(cdc.decode(log_df(spark, [change(1, "I", {"seq_no": "1", "op_time": "mine"})])))
    times = [r.value for r in state.lookup_enrich(changes).where("field = 'op_time'").collect()]
    assert len(times) == 1 and times != ["mine"]
    assert state.flatten_carry(changes).where("field = 'op_time'").count() == 0
