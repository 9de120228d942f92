"""Reruns, restarts and inputs at the edge, with rows made up for the tests."""

import datetime as dt
import io
import os
import zipfile

import pytest

from panelcast.operators import reports
from panelcast.plans import load, models
from panelcast.streaming import loader

RAW = ("source string, row_no bigint, landed_at timestamp_ntz, country string, date string, "
       "sector string, mtco2_per_day string")


@pytest.fixture(scope="module")
def allow(spark):
    return spark.createDataFrame([("A", dt.date(2024, 1, 1), None)], "country string, added_on date, note string")


def raw(spark, *values, source="f", day=5):
    return spark.createDataFrame([(source, i + 2, dt.datetime(2024, 1, day), "A", f"{i + 1:02}/01/2024", "x", str(v))
                                  for i, v in enumerate(values)], RAW)


def test_yearly_change(spark):
    rows = [(dt.date(y, 1, d), "A", "x", float(v)) for y, d, v in [(2020, 1, 60), (2020, 2, 40), (2021, 1, 150), (2023, 1, 30)]]
    panel = spark.createDataFrame(rows, "date date, entity string, category string, value double")
    got = {r.year: (r.total_value, r.yoy_change_pct) for r in reports.yearly_change(panel).collect()}
    assert got == {2020: (100.0, None), 2021: (150.0, 50.0), 2023: (30.0, None)}


def test_two_loads_give_the_same_table(spark, allow, tmp_path):
    rows = raw(spark, *range(1, 29))
    tables = []
    for i, parts in enumerate((1, 7)):
        load.load_fact_table(rows.repartition(parts), allow, str(tmp_path / str(i)))
        tables.append(sorted(map(tuple, spark.read.parquet(str(tmp_path / str(i))).collect())))
    assert tables[0] == tables[1] and len({r[0] for r in tables[0]}) == 28


def test_nothing_rejected(spark, allow, tmp_path):
    rejected = load.quarantine_rejected(raw(spark, 1, 2), allow, str(tmp_path / "rejected"))
    assert rejected.collect() == [] and "reason" in rejected.columns


def test_streams_share_a_table_and_replays_count_once(spark, allow, tmp_path):
    table, totals = str(tmp_path / "table"), str(tmp_path / "totals")
    for name, rows in (("one", raw(spark, 1, 2)), ("two", raw(spark, 9, 9, 3, day=6))):
        rows.write.parquet(str(tmp_path / name))
        loader.start_loader(spark, str(tmp_path / name), allow, table, str(tmp_path / f"ck_{name}")).awaitTermination()
        loader.start_daily_totals(spark, table, totals, str(tmp_path / "ck_totals")).awaitTermination()
    assert sorted(r.value for r in loader.loaded_panel(spark, table).collect()) == [1.0, 2.0, 3.0]
    # A load batch that runs again rewrites its files; the totals read them as new rows.
    sink = loader.FirstRowSink(allow, table, str(tmp_path / "ck_one"))
    sink(raw(spark, 1, 2), 0)
    loader.start_daily_totals(spark, table, totals, str(tmp_path / "ck_totals")).awaitTermination()
    assert sorted(r.daily_total for r in loader.current_totals(spark, totals).collect()) == [1.0, 2.0, 3.0]


def test_unknown_entity_is_an_error(spark, data_dir):
    with pytest.raises(ValueError, match="no rows"):
        models.forecast_target_entity(spark, os.path.join(data_dir, "sf0.001"), entity="Nowhere")
