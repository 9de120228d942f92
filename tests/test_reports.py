"""Report edge cases on a tiny panel (values made up for the test)."""

import datetime as dt

import pytest

from panelcast.operators import reports as rep


@pytest.fixture(scope="module")
def panel(spark):
    data = [
        (dt.date(2024, 1, 1), "A", "x", 10.0),
        (dt.date(2024, 1, 1), "A", "y", 30.0),
        (dt.date(2024, 1, 2), "A", "x", 20.0),
        (dt.date(2025, 1, 6), "A", "x", 90.0),
        (dt.date(2024, 1, 1), "B", "x", 100.0),
        (dt.date(2026, 1, 4), "B", "x", 50.0),
        (dt.date(2024, 1, 7), "C", "y", 100.0),
    ]
    return spark.createDataFrame(data, "date date, entity string, category string, value double")


def by_entity(df, key="entity"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_entity_totals(panel):
    got = by_entity(rep.entity_totals(panel))
    assert (got["A"]["total_value"], got["A"]["mean_row_value"]) == (150.0, 37.5)
    assert (got["B"]["total_value"], got["B"]["mean_row_value"]) == (150.0, 75.0)
    assert (got["C"]["total_value"], got["C"]["mean_row_value"]) == (100.0, 100.0)


def test_slice_kpis_use_daily_mean(panel):
    r = rep.slice_kpis(panel, "A").collect()[0]
    assert (r["total_value"], r["mean_daily_total"], r["days"]) == (150.0, 50.0, 3)
    empty = rep.slice_kpis(panel, "A", []).collect()[0]
    assert (empty["total_value"], empty["mean_daily_total"], empty["days"]) == (0.0, None, 0)


def test_category_breakdown(panel):
    got = {r["category"]: r["pct_of_entity"] for r in rep.category_breakdown(panel, "A").collect()}
    assert got == {"x": 80.0, "y": 20.0}


def test_rolling_average_counts_rows(panel):
    got = [r["rolling_30_avg"] for r in rep.rolling_average(panel, "A").orderBy("date").collect()]
    assert got == [40.0, 30.0, 50.0]


def test_weekday_pattern(panel):
    got = {r["weekday"]: (r["weekday_no"], r["avg_daily_total"]) for r in rep.weekday_pattern(panel, "A").collect()}
    assert got == {"Monday": (0, 65.0), "Tuesday": (1, 20.0)}


def test_rank_share_ties(panel):
    got = by_entity(rep.entity_rank_share(panel))
    assert [got[e]["rank_position"] for e in "ABC"] == [1, 1, 3]
    assert [got[e]["pct_of_total"] for e in "ABC"] == [37.5, 37.5, 25.0]


def test_pivots_fill_zero(panel):
    b = by_entity(rep.year_pivot(panel))["B"]
    assert (b["yr_2024"], b["yr_2025"], b["yr_2026"]) == (100.0, 0.0, 50.0)
    c = by_entity(rep.category_pivot(panel, ["x", "y"]))["C"]
    assert (c["x"], c["y"]) == (0.0, 100.0)


def test_yearly_change_needs_previous_year(panel):
    got = {(r["entity"], r["year"]): r["yoy_change_pct"] for r in rep.yearly_change(panel).collect()}
    assert got[("A", 2025)] == 50.0
    assert got[("B", 2026)] is None
    assert got[("A", 2024)] is None


def test_top_days_ties_by_date(spark):
    panel = spark.createDataFrame(
        [(dt.date(2024, 1, d), "A", "x", v) for d, v in [(1, 5.0), (2, 7.0), (3, 7.0), (4, 1.0), (5, 2.0),
                                                          (6, 3.0), (7, 9.0)]],
        "date date, entity string, category string, value double")
    got = [(r["rank_position"], r["date"].day) for r in rep.top_days(panel, "A").orderBy("rank_position").collect()]
    assert got == [(1, 7), (2, 2), (3, 3), (4, 1), (5, 6)]


def test_restrict_unknown_entity_is_empty(panel):
    assert rep.monthly_totals(panel, "nobody").count() == 0


def test_dimension_values_positions(spark):
    fact = spark.createDataFrame([(1, dt.date(2024, 1, 1), "b", "Z", 1.0), (2, dt.date(2024, 1, 1), "B", "a", 1.0),
                                  (3, dt.date(2024, 1, 2), "b", "a", 1.0)],
                                 "id bigint, date date, country string, sector string, mtco2_per_day double")
    got = sorted(tuple(r) for r in rep.dimension_values(fact).collect())
    assert got == [("category", "Z", 1), ("category", "a", 2), ("entity", "B", 1), ("entity", "b", 2)]


def test_shares_are_null_when_the_total_is_zero(spark):
    panel = spark.createDataFrame([(dt.date(2024, 1, 1), "Z", "x", 5.0), (dt.date(2024, 1, 1), "Z", "y", -5.0)],
                                  "date date, entity string, category string, value double")
    assert {r["category"]: r["pct_of_entity"] for r in rep.category_breakdown(panel).collect()} == \
        {"x": None, "y": None}
    assert [r["pct_of_total"] for r in rep.entity_rank_share(panel).collect()] == [None]
    assert {r["category"]: r["pct_of_month"] for r in rep.category_share_by_entity_month(panel).collect()} == \
        {"x": None, "y": None}
    yearly = spark.createDataFrame([(dt.date(2023, 1, 1), "Z", "x", 0.0), (dt.date(2024, 1, 1), "Z", "x", 4.0)],
                                   "date date, entity string, category string, value double")
    assert {r["year"]: r["yoy_change_pct"] for r in rep.yearly_change(yearly).collect()} == {2023: None, 2024: None}


def test_empty_category_list_gives_an_empty_slice(panel):
    assert rep.slice_panel(panel, "A", []).count() == 0
    assert rep.slice_panel(panel, "A", ["x"]).count() == 3
    assert rep.slice_panel(panel, "nobody").count() == 0


def test_priority_sources(panel):
    got = {(r.entity, r.category): (r.total_value, r.rank_position, r.running_pct) for r in rep.priority_sources(panel).collect()}
    assert got == {("B", "x"): (150.0, 1, 37.5), ("A", "x"): (120.0, 2, 67.5), ("C", "y"): (100.0, 3, 92.5), ("A", "y"): (30.0, 4, 100.0)}
    tied = rep.priority_sources(panel.where("date = date'2024-01-01' and entity = 'B' or entity = 'C'"))
    assert [(r.rank_position, r.running_pct) for r in tied.collect()] == [(1, 100.0)] * 2
    assert rep.priority_sources(panel.limit(0)).collect() == []


def test_year_to_date_compares_equal_days(spark):
    day = dt.date
    rows = [
        (day(2024, 2, 29), "A", "x", 1000.0), (day(2024, 3, 1), "A", "x", 10.0), (day(2024, 3, 1), "A", "y", 30.0),
        (day(2024, 3, 2), "A", "x", 500.0), (day(2023, 3, 1), "A", "x", 700.0), (day(2025, 3, 1), "A", "x", 14.0),
        (day(2025, 3, 1), "A", "y", 20.0), (day(2025, 3, 3), "A", "y", 900.0), (day(2024, 5, 1), "B", "x", 5.0),
        (day(2023, 1, 1), "C", "x", 0.0), (day(2024, 1, 1), "C", "x", 5.0),
    ]
    panel = spark.createDataFrame(rows, "date date, entity string, category string, value double")
    got = {r[:2]: r[2:] for r in rep.year_to_date_change(panel).collect()}
    assert got == {("A", "x"): (day(2025, 3, 3), 1, 14.0, 10.0, 10.0), ("A", "y"): (day(2025, 3, 3), 1, 20.0, 30.0, -25.0),
                   ("C", "x"): (day(2024, 1, 1), 1, 5.0, 0.0, None)}
