"""Jobs compared with their reference SQL run in DuckDB over the same tables."""

import datetime as dt
import decimal
import os

import duckdb
import pytest
from pyspark.sql import Row

from tributary.plans import jobs, logs, metrics, oracles, store

TABLES = ["change_log", "metric_log", "flight_log", "store_cells", "typed_rows", "roster_csv",
          "roster_json", "consumer_offsets"]
MODULES = [jobs, metrics, store, logs]


def _job(name):
    for mod in MODULES:
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


def norm(v):
    if isinstance(v, Row):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v
    return v


def _duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracles.ORACLES))
def test_job_equals_reference_sql(spark, data_root, name, where):
    d = os.path.join(data_root, where)
    df = _job(name)(spark, d)
    cols, want_rows = _duck(d, oracles.ORACLES[name])
    got = sorted((tuple(norm(r[c]) for c in df.columns) for r in df.collect()), key=repr)
    index = [cols.index(c) for c in df.columns]
    want = sorted((tuple(norm(r[i]) for i in index) for r in want_rows), key=repr)
    assert len(got) == len(want)
    assert got == want
