"""Each deterministic job equals its DuckDB reference SQL over the same tables."""

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from tickertone import jobs
from tickertone.streaming import jobs as stream_jobs
from tickertone.operators.sql import reference_sql

TABLES = ("feed_articles", "news_pages", "model_replies", "analysis_runs", "watch_entries")
SQL = reference_sql()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (np.floating,)):
        return round(float(v), 9)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_job_equals_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    columns, want = _duck(folder, SQL[name])
    df = getattr(jobs, name, None) or getattr(stream_jobs, name)
    df = df(spark, folder)
    assert df.columns == list(columns)
    got = _rows(df.collect())
    want = _rows(want)
    assert len(got) == len(want)
    assert got == want
