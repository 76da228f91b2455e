"""Small hand-built inputs with known results for the metric, store, loader and time jobs."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from helpers import log_df
from tributary.functions import times
from tributary.operators import metrics as m
from tributary.operators import state
from tributary.operators import windows as win
from tributary.sources import logs, roster, store

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def metric_log(spark, values, partition=0):
    """A metric log whose values are made up for the test."""
    rows = []
    for i, v in enumerate(values):
        raw = None if v is None else (v if isinstance(v, bytes) else json.dumps(v).encode())
        rows.append((None, raw, "metrics", partition, i, T0 + dt.timedelta(seconds=i)))
    return log_df(spark, rows)


def test_metric_decode_types(spark):
    values = [{"id": "a", "num": 41, "ts": "x", "timestampOp": 5},
              {"id": 17, "num": "12", "timestampOp": "7"},
              {"id": None, "num": 1.5},
              {"num": 9223372036854775807},
              {"num": 9223372036854775808},
              {"timestampOp": "7.0", "host": "h"},
              None, b'{"id": "a", "num": 1', b"[1]"]
    decoded = m.decode_metrics(metric_log(spark, values)).orderBy("offset").collect()
    got = [(r.id, r.num, r.ts, r.timestampOp, r.reason) for r in decoded]
    assert got == [("a", 41, "x", 5, None), ("17", 12, None, 7, None), (None, None, None, None, None),
                   (None, 9223372036854775807, None, None, None), (None, None, None, None, None),
                   (None, None, None, None, None), (None, None, None, None, "tombstone"),
                   (None, None, None, None, "malformed"), (None, None, None, None, "malformed")]


def test_increment_wraps_and_keeps_null(spark):
    rows = spark.createDataFrame([(0, 0, "a", 41, "t", 1), (0, 1, "a", None, "t", 1),
                                  (0, 2, "b", 9223372036854775807, None, None)],
                                 "partition int, offset long, id string, num long, ts string, timestampOp long")
    got = [r.num for r in m.increment(rows).orderBy("offset").collect()]
    assert got == [42, None, -9223372036854775808]


def test_keyed_upsert_skips_nulls(spark):
    rows = spark.createDataFrame([(0, 0, "a", 1, "x"), (0, 1, "a", None, "y"), (0, 2, None, 5, "z")],
                                 "partition int, offset long, id string, num long, ts string")
    got = [tuple(r) for r in state.keyed_upsert(rows, "id", ["id", "num", "ts"]).collect()]
    assert got == [("a", 1, "y")]


def test_csv_loader_rules(spark):
    lines = spark.createDataFrame([(1, "k,n,3,extra"), (2, "k2,n"), (3, "k3,n,"), (4, ""),
                                   (5, ",n,4"), (6, "k,m,5"), (7, "﻿k, n ,6")], "line_no long, value string")
    cells = {(r.row_key, r.qualifier): r.value for r in roster.upsert_cells(roster.csv_cells(lines)).collect()}
    assert cells == {("k", "name"): "m", ("k", "age"): "5", ("﻿k", "name"): " n ", ("﻿k", "age"): "6"}
    rej = {(r.line_no, r.reason) for r in roster.rejects(lines, spark.createDataFrame([], "line_no long, value string")).collect()}
    assert rej == {(2, "short_line"), (3, "short_line"), (4, "short_line"), (5, "missing_key")}


def test_seek_by_time_is_not_a_filter(spark):
    stamps = [10, 30, 20, 40]
    rows = [(None, b"{}", "test", 0, o, T0 + dt.timedelta(seconds=s)) for o, s in enumerate(stamps)]
    got = sorted(r.offset for r in logs.scan_from_time(log_df(spark, rows), "test", T0 + dt.timedelta(seconds=25)).collect())
    assert got == [1, 2, 3]


def test_range_scan_compares_bytes(spark):
    v = dt.datetime(2026, 1, 1)
    cells = spark.createDataFrame([(k, "info", "q", k, v) for k in ["099", "100", "1000", "106", "107", "10"]],
                                  "row_key string, family string, qualifier string, value string, version timestamp")
    got = sorted(r.row_key for r in store.range_scan(cells, "info", "100", "107").collect())
    assert got == ["100", "1000", "106"]


def test_daily_max_is_text_order(spark):
    rows = spark.createDataFrame([(1, T0, "9"), (1, T0, "10000"), (1, T0, "-25")],
                                 "flight int, ts timestamp, altitude string")
    assert win.daily_max(rows, "flight", "ts", "altitude").collect()[0].max_altitude == "9"


def test_monotonic_stamp_and_watermark(spark):
    rows = spark.createDataFrame([(0, i, t) for i, t in enumerate([1000, 9000, 2000, 10000])],
                                 "partition int, offset long, timestampOp long")
    stamped = [r.event_ms for r in win.monotonic_event_time(rows).orderBy("offset").collect()]
    assert stamped == [1000, 9000, 9000, 10000]
    marks = win.bounded_watermark(rows).orderBy("offset").collect()
    assert marks[-1].watermark_ms == 5000
    late = [(r.offset, r.lateness_ms) for r in win.late_records(rows).collect()]
    assert late == [(2, 2000)]


def test_time_helpers(spark):
    df = spark.createDataFrame([("2020-02-30",), ("2020-2-6",), ("2020-02-26 02:31:31",),
                                ("20200226",), ("2020-02-26 02:31:31.0",), (" 2020-02-26",), (None,)], "ts string")
    got = df.select("ts", times.matching_pattern(F.col("ts")).alias("p"),
                    times.is_valid(F.col("ts")).alias("v"),
                    F.date_format(times.day_start(times.parse_with(F.col("ts"), times.STANDARD)), "yyyyMMddHHmmss").alias("s"),
                    F.date_format(times.day_end(times.parse_with(F.col("ts"), times.STANDARD)), "yyyyMMddHHmmss").alias("e"),
                    ).collect()
    assert [(r.p, r.v) for r in got] == [(None, False), (None, False), ("yyyy-MM-dd HH:mm:ss", True),
                                          ("yyyyMMdd", False), ("yyyy-MM-dd HH:mm:ss.0", False), (None, False),
                                          (None, False)]
    assert (got[2].s, got[2].e) == ("20200226000000", "20200226235959")
    fmt = spark.createDataFrame([(1582684291000,), (1582684291999,)], "ms long").select(
        times.format_epoch_millis(F.col("ms")).alias("f")).collect()
    assert [r.f for r in fmt] == ["2020-02-26 10:31:31", "2020-02-26 10:31:31"]


def test_json_project_list_order_and_nulls(spark):
    rows = spark.createDataFrame([(0, 0, 1, 123123, "1sdkjk", 2), (0, 1, None, 1, None, 2)],
                                 "partition int, offset long, id int, num long, ts string, timestampOp long")
    got = [r.body for r in m.json_project(rows, "id,ts").orderBy("offset").collect()]
    assert got == ['{"id":1,"ts":"1sdkjk"}', "{}"]


def test_streaming_watermark_drops_late_rows(spark):
    """Seconds [1, 12] [30] [45] [2] [70] in five micro-batches, 10 s windows, 5 s watermark."""
    folder = tempfile.mkdtemp(prefix="wm-")
    batches = [[1, 12], [30], [45], [2], [70]]
    offset = 0
    for i, secs in enumerate(batches):
        rows = []
        for s in secs:
            rows.append((None, json.dumps({"id": "d", "timestampOp": s * 1000}).encode(), "metrics", 0, offset,
                         T0 + dt.timedelta(seconds=offset)))
            offset += 1
        log_df(spark, rows).coalesce(1).write.parquet(f"{folder}/b{i}")
    flat = tempfile.mkdtemp(prefix="wm-flat-")
    for i in range(len(batches)):
        for name in os.listdir(f"{folder}/b{i}"):
            if name.endswith(".parquet"):
                os.link(f"{folder}/b{i}/{name}", f"{flat}/{i:03d}-{name}")
    stream = logs.stream_log(spark, flat, max_files_per_trigger=1)
    counts = win.watermarked_counts(m.metric_rows(m.decode_metrics(stream)), "timestampOp", seconds=10)
    seen = []
    q = (counts.writeStream.outputMode("append").foreachBatch(lambda b, _i: seen.extend(b.collect()))
         .option("checkpointLocation", tempfile.mkdtemp(prefix="wm-ckpt-")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted((int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()), r.n) for r in seen)
    assert got == [(0, 1), (10, 1), (30, 1), (40, 1)]


def test_positional_loader(spark):
    rows = spark.createDataFrame([(1, ["k1", "Ann", "30"]), (2, ["k1", None, "31"]), (3, ["", "x", "1"]),
                                  (4, ["k2", "Bo"])], "line_no long, fields array<string>")
    got = {(r.row_key, r.qualifier): r.value for r in roster.upsert_cells(roster.positional_cells(rows)).collect()}
    assert got == {("k1", "name"): "Ann", ("k1", "age"): "31", ("k2", "name"): "Bo"}


def test_heavy_hitters_with_small_summaries(spark):
    import random
    from tributary.operators.heavy import heavy_hitters
    rng = random.Random(3)
    keys = ["hot"] * 300 + ["warm"] * 120 + [f"k{rng.randint(0, 400)}" for _ in range(600)]
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "row_key string").repartition(4)
    got = {r.row_key: r.share for r in heavy_hitters(df, "row_key", threshold=0.1, k=12).collect()}
    total = len(keys)
    counts = {k: keys.count(k) for k in set(keys)}
    assert got == {k: n / total for k, n in counts.items() if n / total >= 0.1}


def test_numeric_device_ids_keep_their_digits(spark):
    """Records made up for the test: numeric ids in several spellings, and text that looks like one."""
    import datetime as dt
    from helpers import log_df
    from tributary.operators.metrics import decode_metrics
    ids = {"1.50": "1.50", "1e3": "1e3", "-2E-4": "-2E-4", "12": "12", '"1.50"': "1.50", '"1e3"': "1e3", "null": None,
           "123456789012345678901234567890.10": "123456789012345678901234567890.10", "true": "true"}
    rows = [(None, ('{"num": 1.5, "id": ' + i + ', "ts": "a, 7, b"}').encode(), "m", 0, n, dt.datetime(2026, 3, 2)) for n, i in enumerate(ids)]
    got = decode_metrics(log_df(spark, rows)).orderBy("offset").collect()
    assert [r.id for r in got] == list(ids.values()) and {(r.num, r.ts) for r in got} == {(None, "a, 7, b")}
