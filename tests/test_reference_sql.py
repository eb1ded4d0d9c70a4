"""Every job that has reference SQL gives exactly the rows DuckDB gives.

The reference statements live beside the jobs (rinkframe/plans/sql) and run
on DuckDB over the same Parquet tables.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from rinkframe.plans import jobs
from rinkframe.plans.reference_sql import reference_sql

SQL = reference_sql()


def _norm(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6) + 0.0
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("game_feed", "player_feed", "legacy_shot_lines"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    con = _duck(folder)
    result = con.execute(SQL[name])
    assert df.columns == [c[0] for c in result.description]
    assert _rows(df.collect()) == _rows(result.fetchall())
