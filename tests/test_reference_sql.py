"""Jobs compared with their DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from hirelake.plans import batch
from hirelake.plans.sql import reference_sql

TABLES = ["raw_postings", "job_pages", "batch_files", "dashboard_requests", "search_categories"]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(sf_medium):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_medium, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, duck, sf_medium, name):
    df = getattr(batch, name)(spark, sf_medium)
    got = _rows(df.collect())
    want = _rows(duck.execute(reference_sql()[name]).fetchall())
    assert len(got) == len(want)
    assert got == want
