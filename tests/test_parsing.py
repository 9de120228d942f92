import datetime as dt
import math

from panelcast.functions.parsing import parse_day_first_date, parse_finite_number


def test_day_first_dates(spark):
    cases = [
        ("02/01/2024", dt.date(2024, 1, 2)),
        ("2/1/2024", dt.date(2024, 1, 2)),
        ("3/1/2024", dt.date(2024, 1, 3)),
        ("1/10/2020", dt.date(2020, 10, 1)),
        ("2024-02-29", dt.date(2024, 2, 29)),
        ("31/02/2024", None),
        ("00/00/0000", None),
        ("2023-02-29", None),
        (" 02/01/2024", None),
        ("02/01/2024 ", None),
        ("2024/13/45", None),
        ("TBD", None),
        ("", None),
        ("https://example.org/exports", None),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "raw string, expected date")
    got = df.select("expected", parse_day_first_date("raw").alias("d")).collect()
    for r in got:
        assert r["d"] == r["expected"]


def test_finite_numbers(spark):
    cases = [
        ("1.5", 1.5), ("9", 9.0), ("1e1", 10.0), ("0.3e-2", 0.003), (" 4.5 ", 4.5), ("-3", -3.0),
        ("-0", 0.0), ("+2.25", 2.25), ("n/a", None), ("", None), ("-", None), ("inf", None),
        ("NaN", None), ("-Infinity", None), ("1,25", None), ("1e400", None), (None, None),
    ]
    df = spark.createDataFrame(cases, "raw string, expected double")
    for r in df.select("expected", parse_finite_number("raw").alias("v")).collect():
        if r["expected"] is None:
            assert r["v"] is None
        else:
            assert math.isclose(r["v"], r["expected"])
