"""Streaming jobs: any split into micro-batches and any restart give the batch result."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import read_rows
import model
from tributary.plans import cdc
from tributary.plans.jobs import replicate
from tributary.schemas import LOG
from tributary.session import for_batch
from tributary.sources.logs import read_log


def _landed(spark, data_dir, parts, copies=False):
    """The change log landed as several files (each a future micro-batch), in offset order."""
    folder = tempfile.mkdtemp(prefix="landed-")
    log = read_log(spark, os.path.join(data_dir, "change_log.parquet"))
    bounds = log.selectExpr("max(offset)").first()[0] + 1
    step = bounds // parts + 1
    for i in range(parts):
        piece = log.where((F.col("offset") >= i * step) & (F.col("offset") < (i + 1) * step))
        if copies and i > 0:
            # a redelivery: records of the previous file arrive again in this one
            piece = piece.unionByName(log.where((F.col("offset") >= (i - 1) * step) & (F.col("offset") < i * step)))
        piece.coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    # the stream source reads files of one folder
    flat = tempfile.mkdtemp(prefix="landed-flat-")
    for i in range(parts):
        src = f"{folder}/part-{i:03d}"
        for name in sorted(os.listdir(src)):
            if name.endswith(".parquet"):
                os.link(f"{src}/{name}", f"{flat}/{i:03d}-{name}")
    return flat


def _expect(data_dir):
    changes = model.valid(model.records(read_rows(data_dir, "change_log")))
    docs, missing = model.doc_state(changes)
    return model.wide_state(changes), docs, missing


def _feed(rep):
    """The published feed, without the publishing time."""
    rows = [(r.src_partition, r.src_offset, r.key, {k: v for k, v in json.loads(r.value).items() if k != "op_time"})
            for r in rep.feed_table().collect()]
    return sorted(rows, key=lambda r: r[:2])


def _rejects(rep):
    return sorted((r.partition, r.offset, r.reason) for r in rep.reject_table().collect())


@pytest.fixture(scope="module")
def whole(spark, odd):
    """All outputs of the log replicated as a single batch."""
    return replicate(spark, os.path.join(odd, "change_log.parquet"), tempfile.mkdtemp(prefix="rep-"))


def _same_outputs(rep, whole, odd):
    wide, docs, missing = _expect(odd)
    assert {(r.row_key, r.col): r.val for r in rep.wide_table().collect()} == wide
    assert {(r.doc_id, r.field): r.value for r in rep.documents().collect()} == docs
    assert _rejects(rep) == _rejects(whole)
    assert _feed(rep) == _feed(whole)


def test_one_batch_equals_the_model(spark, odd, whole):
    _, _, missing = _expect(odd)
    _same_outputs(whole, whole, odd)
    decode_rejects = [(r.partition, r.offset, r.reason) for r in cdc.cdc_rejects(spark, odd).collect()]
    assert _rejects(whole) == sorted(decode_rejects + [(p, o, "document_missing") for p, o, _, _ in missing])
    assert len(_feed(whole)) == len(model.valid(model.records(read_rows(odd, "change_log"))))


def test_batches_with_redelivery_equal_one_batch(spark, odd, whole):
    rep = replicate(spark, _landed(spark, odd, 4, copies=True), tempfile.mkdtemp(prefix="rep-"), files_per_batch=1)
    assert len(rep.cells.batches.committed()) == 4
    _same_outputs(rep, whole, odd)


def test_restart_between_writes_equals_uninterrupted(spark, odd, whole):
    landed = _landed(spark, odd, 3)
    for stop in [(0, "rejects"), (1, "cells"), (2, "feed")]:
        rep = replicate(spark, landed, tempfile.mkdtemp(prefix="rep-"), stop_at=stop, files_per_batch=1)
        _same_outputs(rep, whole, odd)
        for out in (rep.rejects, rep.cells.batches, rep.docs.batches, rep.inserted.batches, rep.feed):
            assert sorted(out.committed()) == [0, 1, 2]


def test_saved_folds_and_more_batches(spark, odd, whole):
    """A save that broke off leaves an attempt without its mark, and the next one isn't disturbed."""
    landed = _landed(spark, odd, 4)
    first, root = tempfile.mkdtemp(prefix="landed-first-"), tempfile.mkdtemp(prefix="rep-")
    for name in os.listdir(landed):
        if not name.startswith("003-"):
            os.link(f"{landed}/{name}", f"{first}/{name}")
    rep = replicate(spark, first, root, files_per_batch=1)
    os.makedirs(f"{rep.cells.saved.path}/batch_id=2/attempt=broken")
    rep.save(2)
    rep.save(2)          # nothing new: the saved folds stand
    for name in os.listdir(landed):
        if name.startswith("003-"):
            os.link(f"{landed}/{name}", f"{first}/{name}")
    rep = replicate(spark, first, root, files_per_batch=1)
    assert sorted(rep.cells.batches.committed()) == [0, 1, 2, 3]
    _same_outputs(rep, whole, odd)


def test_event_clock_across_batches_equals_batch(spark, odd):
    from tributary.plans import metrics as pm
    from tributary.sources.logs import stream_log
    from tributary.streaming.metric_jobs import MonotonicCounts, sql_stream
    from tributary.operators import metrics as m
    folder = tempfile.mkdtemp(prefix="metric-landed-")
    log = read_log(spark, os.path.join(odd, "metric_log.parquet"))
    top = log.selectExpr("max(offset)").first()[0] + 1
    for i in range(3):
        piece = log.where((F.col("offset") >= i * top // 3) & (F.col("offset") < (i + 1) * top // 3))
        piece.coalesce(1).write.parquet(f"{folder}/p{i}")
    flat = tempfile.mkdtemp(prefix="metric-flat-")
    for i in range(3):
        for name in os.listdir(f"{folder}/p{i}"):
            if name.endswith(".parquet"):
                os.link(f"{folder}/p{i}/{name}", f"{flat}/{i:03d}-{name}")
    rows = sql_stream(stream_log(spark, flat, max_files_per_trigger=1), m.INCREMENT_SQL.format(view="metrics"))
    counter = MonotonicCounts(spark, tempfile.mkdtemp(prefix="mono-"))
    counter.start(rows).awaitTermination()
    assert sorted(counter.totals.batches.committed()) == [0, 1, 2]
    got = sorted(tuple(r) for r in counter.counts().collect())
    want = sorted(tuple(r) for r in pm.metric_window_counts_monotonic(spark, odd).collect())
    assert got == want


def test_daily_max_stream_over_batches_equals_batch(spark, odd):
    from tributary.plans import metrics as pm
    from tributary.sources.logs import stream_log
    from tributary.streaming.flight_jobs import DailyMaxJob
    folder = tempfile.mkdtemp(prefix="flight-landed-")
    log = read_log(spark, os.path.join(odd, "flight_log.parquet"))
    top = log.selectExpr("max(offset)").first()[0] + 1
    flat = tempfile.mkdtemp(prefix="flight-flat-")
    for i in range(3):
        piece = log.where((F.col("offset") >= i * top // 3) & (F.col("offset") < (i + 1) * top // 3))
        piece.coalesce(1).write.parquet(f"{folder}/p{i}")
        for name in os.listdir(f"{folder}/p{i}"):
            if name.endswith(".parquet"):
                os.link(f"{folder}/p{i}/{name}", f"{flat}/{i:03d}-{name}")
    job = DailyMaxJob(spark, tempfile.mkdtemp(prefix="daily-"))
    job.start(stream_log(spark, flat, max_files_per_trigger=1)).awaitTermination()
    assert sorted(job.partials.committed()) == [0, 1, 2]
    got = sorted(tuple(r) for r in job.publish().collect())
    want = sorted(tuple(r) for r in pm.daily_max(spark, odd).collect())
    assert got == want


def test_persisted_table_of_a_small_batch_has_few_partitions(spark, tmp_path):
    spark.range(100).write.parquet(str(tmp_path / "log"))
    counts = []

    def work(batch, _batch_id):
        kept = for_batch(batch).dropDuplicates(["id"]).persist()
        counts.append((kept.count(), kept.rdd.getNumPartitions()))
        kept.unpersist()

    stream = spark.readStream.schema("id long").parquet(str(tmp_path / "log")).writeStream.foreachBatch(work)
    stream.option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start().awaitTermination()
    assert counts == [(100, 1)]
