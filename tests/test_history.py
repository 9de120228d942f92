"""A fact table with history against a replay of its deliveries (rows made up for the test)."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from panelcast.plans.history import add_deliveries, panel_at, value_periods

SCHEMA = ("source string, row_no bigint, landed_at timestamp_ntz, country string, date string, "
          "sector string, mtco2_per_day string, seen_at timestamp_ntz")
START = dt.datetime(2024, 1, 1)


def deliveries(seed=5, n=300):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        landed = START + dt.timedelta(days=rng.randrange(20))
        rows.append((f"f{rng.randrange(3)}", i, landed, rng.choice(["A", "B", "Z", None]), f"0{rng.randint(1, 4)}/01/2024", "x",
                     rng.choice(["1", "2", "3", "n/a"]), START + dt.timedelta(days=rng.randrange(30))))
    return rows


def state(rows, moment):
    first = {}
    for source, row_no, landed, country, date, sector, value, seen in rows:
        if country in ("A", "B") and value != "n/a" and seen <= moment:
            key = (dt.date(2024, 1, int(date[:2])), country, sector)
            first[key] = min(first.get(key, ((dt.datetime.max,), 0)), ((landed, source, row_no), float(value)))
    return {key: value for key, (_, value) in first.items()}


@pytest.fixture(scope="module")
def allow(spark):
    return spark.createDataFrame([("A",), ("B",), ("B",), (None,)], "country string")


@pytest.mark.parametrize("loads", [1, 4])
def test_every_past_state_is_readable(spark, allow, tmp_path, loads):
    rows, table = deliveries(), str(tmp_path / "table")
    for part in range(loads):
        add_deliveries(spark.createDataFrame(rows[part::loads], SCHEMA), allow, table)
    periods = value_periods(spark, table).collect()
    for day in range(-1, 31):
        moment = START + dt.timedelta(days=day)
        held = [r for r in periods if r.valid_from <= moment and (r.valid_to is None or moment < r.valid_to)]
        assert len({r[:3] for r in held}) == len(held)
        assert {r[:3]: r.value for r in held} == state(rows, moment)
    moment = START + dt.timedelta(days=11)
    assert {r[:3]: r.value for r in panel_at(spark, table, moment).collect()} == state(rows, moment)
    by_key = {}
    for r in sorted(periods, key=lambda r: (r[:3], r.valid_from)):
        if r[:3] in by_key:
            assert by_key[r[:3]].valid_to == r.valid_from and by_key[r[:3]].value != r.value
        by_key[r[:3]] = r


def test_broken_and_repeated_loads_change_nothing(spark, allow, tmp_path):
    rows, table = deliveries(), str(tmp_path / "table")
    assert value_periods(spark, table).collect() == []
    add_deliveries(spark.createDataFrame(rows[:200], SCHEMA), allow, table)
    before = sorted(value_periods(spark, table).collect(), key=str)
    fails = F.when(F.col("row_no") == 250, F.raise_error(F.lit("disk full"))).otherwise(F.col("sector"))
    more = spark.createDataFrame(rows[200:], SCHEMA)
    with pytest.raises(Exception, match="disk full"):
        add_deliveries(more.withColumn("sector", fails), allow, table)
    assert sorted(value_periods(spark, table).collect(), key=str) == before
    for _ in range(2):
        add_deliveries(more, allow, table)
    assert {r[:3]: r.value for r in panel_at(spark, table).collect()} == state(rows, dt.datetime.max)
    assert {r[:3]: r.value for r in value_periods(spark, table).where("valid_to is null").collect()} == state(rows, dt.datetime.max)
