"""Each job against its equivalent SQL, run by DuckDB over the same parquet tables."""

import datetime as dt
import math
import os

import duckdb
import pandas as pd
import pytest

from panelcast.plans import  load

TABLES = ["emission_rows", "daily_emissions", "entity_allowlist", "model_predictions", "workbook_files", "delivery_rows"]


def _norm(v):
    if v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes, dt.date)):
        v = v.item()
    if isinstance(v, dt.datetime) and v.time() == dt.time(0) and v.tzinfo is None:
        return v
    return v


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, dt.datetime) != isinstance(b, dt.datetime) and isinstance(a, dt.date) and isinstance(b, dt.date):
        a = a.date() if isinstance(a, dt.datetime) else a
        b = b.date() if isinstance(b, dt.datetime) else b
    return a == b


def _sort_key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else str(x)) for x in row)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    folder = os.path.join(data_dir, "sf0.01")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con, folder


def test_approximate_audit_within_five_percent(spark, duck):
    con, folder = duck
    got = load.approx_load_audit(spark, folder).collect()[0]
    exact = con.execute("WITH " + load.PARSED_CTE + """
        SELECT count(*) AS n, count(DISTINCT (pdate, country, sector)) AS k,
               count(DISTINCT country) AS e, count(DISTINCT pdate) AS d FROM c WHERE complete""").fetchall()[0]
    assert got["rows_complete"] == exact[0]
    for est, true in zip((got["keys_est"], got["entities_est"], got["days_est"]), exact[1:]):
        assert abs(est - true) <= 0.05 * true
