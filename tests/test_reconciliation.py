"""Fact table against exports, and names lost to their spelling."""

import datetime as dt

from conftest import rows
from panelcast.operators.reconciliation import near_miss_names, reconcile_panels

PANEL = "date date, entity string, category string, value double"
DAY = dt.date(2024, 1, 1)


def test_each_kind_of_disagreement_is_listed_and_swaps_with_the_panels(spark):
    expected = spark.createDataFrame([(DAY, "A", "x", 1.0), (DAY, "B", "x", 2.0), (DAY, "C", "x", 3.0)], PANEL)
    loaded = spark.createDataFrame([(DAY, "A", "x", 1.0), (DAY, "B", "x", 2.0000000000000004), (DAY, "b", "x", 4.0)],
                                   PANEL)
    assert rows(reconcile_panels(expected, loaded)) == [
        (DAY, "B", "x", "changed", 2.0, 2.0000000000000004), (DAY, "C", "x", "missing", 3.0, None),
        (DAY, "b", "x", "unexpected", None, 4.0)]
    assert [r[3] for r in rows(reconcile_panels(loaded, expected))] == ["changed", "unexpected", "missing"]
    assert rows(reconcile_panels(expected, expected)) == []


def test_repeated_and_incomplete_loaded_rows(spark):
    expected = spark.createDataFrame([(DAY, "A", "x", 1.0), (DAY, "B", "x", 2.0)], PANEL)
    loaded = spark.createDataFrame([(DAY, "A", "x", 1.0), (DAY, "A", "x", 5.0), (DAY, "B", "x", None),
                                    (DAY, None, "x", 7.0)], PANEL)
    assert rows(reconcile_panels(expected, loaded)) == [
        (DAY, "A", "x", "changed", 1.0, 5.0), (DAY, "B", "x", "changed", 2.0, None),
        (DAY, None, "x", "unexpected", None, 7.0)]


def test_near_misses_ignore_outer_space_case_and_unicode_form_only(spark):
    # Country names made up for the test.
    names = [" Réunia", "RÉUNIA", "RÉUNIA", "Reunia", "Réunia", "Nova  Land", None]
    raw = spark.createDataFrame(
        [("f", i, dt.datetime(2024, 1, 2), n, "01/01/2024", "x", "1.5") for i, n in enumerate(names)]
        + [("f", 99, dt.datetime(2024, 1, 2), " Réunia", "01/01/2024", "x", "bad")],
        "source string, row_no long, landed_at timestamp_ntz, country string, date string, sector string, "
        "mtco2_per_day string")
    allow = spark.createDataFrame([("Réunia",), ("Réunia",), ("Nova Land",), (None,)], "country string")
    assert rows(near_miss_names(raw, allow)) == [(" Réunia", "Réunia", 1), ("RÉUNIA", "Réunia", 2)]
