"""Builders of small logs for tests."""

from __future__ import annotations

import datetime as dt
import json

from tributary.schemas import LOG

BASE = dt.datetime(2020, 2, 26, 2, 31, 31)


def change(offset, op, image, partition=0, topic="test", key=None, seconds=None, raw=None):
    """One change record in the log schema (values are made up for the test)."""
    if raw is not None:
        value = raw
    else:
        env = {"table": "test", "op_type": op, "op_ts": "2020-02-26 02:31:31", "pos": "13123123123"}
        if image is not None:
            env["before" if op == "D" else "after"] = image
        value = json.dumps(env).encode()
    ts = BASE + dt.timedelta(seconds=offset if seconds is None else seconds)
    k = key if key is not None else (image or {}).get("seq_no")
    return (k.encode() if isinstance(k, str) else k, value, topic, partition, offset, ts)


def log_df(spark, rows):
    return spark.createDataFrame(rows, LOG)
