"""Dense series, features and splits on a ramp and a gap (values made up for the test)."""

import datetime as dt
import math

import pytest

from panelcast.operators import features as ft
from panelcast.operators import series as se


def ramp(spark, days=200, entity="R"):
    start = dt.date(2020, 1, 1)
    return spark.createDataFrame([(entity, start + dt.timedelta(days=i), float(i), False) for i in range(days)],
                                 "entity string, date date, y double, is_filled boolean")


def test_ramp_feature_rows(spark):
    table = ft.feature_table(ramp(spark)).orderBy("date").collect()
    assert len(table) == 170
    first, last = table[0], table[-1]
    assert first["date"] == dt.date(2020, 1, 31)
    assert (first["y"], first["lag_1"], first["lag_7"], first["lag_30"], first["roll_mean_7"]) == (30, 29, 23, 0, 26)
    assert math.isclose(first["roll_std_7"], 2.160247, rel_tol=1e-6)
    assert (first["dayofweek"], first["month"]) == (4, 1)
    assert last["date"] == dt.date(2020, 7, 18)
    assert (last["y"], last["lag_1"], last["lag_7"], last["lag_30"], last["roll_mean_7"]) == (199, 198, 192, 169, 195)
    assert (last["dayofweek"], last["month"]) == (5, 7)


def test_ramp_split(spark):
    dense = ramp(spark)
    split = ft.split_series(dense).collect()[0]
    assert (split["split_date"], split["train_days"], split["test_days"]) == (dt.date(2020, 6, 9), 160, 40)
    rows = ft.model_rows(dense).collect()
    assert sum(not r["is_test"] for r in rows) == 131
    assert sum(r["is_test"] for r in rows) == 39


@pytest.mark.parametrize("days,eligible", [(89, False), (90, True)])
def test_eligibility_boundary(spark, days, eligible):
    assert ft.eligible_series(ramp(spark, days)).collect()[0]["eligible"] is eligible
    assert (ft.model_rows(ramp(spark, days)).count() > 0) is eligible


def test_interpolation_and_flags(spark):
    series = spark.createDataFrame([("G", dt.date(2024, 1, 2), 10.0), ("G", dt.date(2024, 1, 5), 16.0),
                                    ("S", dt.date(2024, 3, 1), 4.0)], "entity string, date date, y double")
    got = sorted(tuple(r) for r in se.interpolate_gaps(series).collect())
    assert got == [
        ("G", dt.date(2024, 1, 2), 10.0, False),
        ("G", dt.date(2024, 1, 3), 12.0, True),
        ("G", dt.date(2024, 1, 4), 14.0, True),
        ("G", dt.date(2024, 1, 5), 16.0, False),
        ("S", dt.date(2024, 3, 1), 4.0, False),
    ]
    missing = {r["date"].day: (r["y"], r["is_missing"]) for r in se.densify_daily(series).where("entity = 'G'").collect()}
    assert missing == {2: (10.0, False), 3: (None, True), 4: (None, True), 5: (16.0, False)}


def test_gap_summary(spark):
    series = spark.createDataFrame([("G", dt.date(2024, 1, 1), 1.0), ("G", dt.date(2024, 1, 5), 1.0),
                                    ("G", dt.date(2024, 1, 7), 1.0)], "entity string, date date, y double")
    r = se.gap_summary(series).collect()[0]
    assert (r["observed_days"], r["missing_days"], r["longest_gap"], r["eligible"]) == (3, 4, 3, False)


def test_single_day_and_gapless_entities(spark):
    series = spark.createDataFrame([("one", dt.date(2024, 5, 1), 3.0)] +
                                   [("full", dt.date(2024, 1, 1) + dt.timedelta(days=i), 1.0) for i in range(5)],
                                   "entity string, date date, y double")
    gaps = {r["entity"]: r for r in se.gap_summary(series).collect()}
    assert (gaps["one"]["observed_days"], gaps["one"]["missing_days"], gaps["one"]["longest_gap"]) == (1, 0, 0)
    assert (gaps["full"]["missing_days"], gaps["full"]["longest_gap"]) == (0, 0)
    elig = {r["entity"]: r for r in ft.eligible_series(series).collect()}
    assert (elig["one"]["dense_days"], elig["one"]["feature_rows"], elig["one"]["eligible"]) == (1, 0, False)
    dense = se.interpolate_gaps(series)
    assert dense.where("entity = 'one'").count() == 1
    assert ft.feature_table(dense).count() == 0
