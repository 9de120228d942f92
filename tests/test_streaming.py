"""The streaming load equals the batch load however the files are split (rows made up for the test)."""

import datetime as dt

from panelcast.operators import cleaning as cl
from panelcast.streaming import loader

SCHEMA = ("source string, row_no bigint, landed_at timestamp_ntz, country string, date string, "
          "sector string, mtco2_per_day string")


def deliveries():
    first, second, third = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 5), dt.datetime(2024, 3, 5)
    return [
        [("f1", 2, first, "A", "01/01/2024", "x", "1"), ("f1", 3, first, "A", "02/01/2024", "x", "2"),
         ("f1", 4, first, "A", "01/01/2024", "x", "7"), ("f1", 5, first, None, "footer", None, None)],
        [("f2", 2, second, "A", "01/01/2024", "x", "100"), ("f2", 3, second, "B", "03/01/2024", "y", "3"),
         ("f2", 4, second, "Z", "03/01/2024", "y", "3")],
        [("f3", 2, third, "B", "03/01/2024", "y", "50"), ("f3", 3, third, "B", "2024-01-04", "y", "4")],
    ]


def test_stream_equals_batch_and_survives_restarts(spark, tmp_path):
    allow = spark.createDataFrame([("A", dt.date(2024, 1, 1), None), ("B", dt.date(2024, 1, 1), None)],
                                  "country string, added_on date, note string")
    landing, table, totals = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "totals")
    everything = []
    for rows in deliveries():
        everything += rows
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(landing)
        loader.start_loader(spark, landing, allow, table, str(tmp_path / "ck_load")).awaitTermination()
        loader.start_daily_totals(spark, table, totals, str(tmp_path / "ck_totals")).awaitTermination()
    # Running again with nothing new changes nothing.
    loader.start_loader(spark, landing, allow, table, str(tmp_path / "ck_load")).awaitTermination()
    batch = cl.clean_panel(spark.createDataFrame(everything, SCHEMA), allow)
    streamed = loader.loaded_panel(spark, table).drop("restated")
    assert sorted(tuple(r) for r in streamed.collect()) == sorted(tuple(r) for r in batch.collect())
    want = {(r["entity"], r["date"]): r["t"] for r in batch.groupBy("entity", "date").agg({"value": "sum"})
            .withColumnRenamed("sum(value)", "t").collect()}
    got = {(r["entity"], r["date"]): r["daily_total"] for r in loader.current_totals(spark, totals).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 1e-9 * max(1.0, abs(want[k])) for k in want)


def test_one_file_per_batch_gives_the_same_table(spark, tmp_path):
    allow = spark.createDataFrame([("A", dt.date(2024, 1, 1), None), ("B", dt.date(2024, 1, 1), None)],
                                  "country string, added_on date, note string")
    landing, table = str(tmp_path / "landing"), str(tmp_path / "table")
    everything = []
    for rows in deliveries():
        everything += rows
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    query = loader.start_loader(spark, landing, allow, table, str(tmp_path / "ck"), max_files_per_trigger=1)
    query.awaitTermination()
    assert len(query.recentProgress) >= 3
    batch = cl.clean_panel(spark.createDataFrame(everything, SCHEMA), allow)
    assert sorted(tuple(r) for r in loader.loaded_panel(spark, table).drop("restated").collect()) == \
        sorted(tuple(r) for r in batch.collect())


def test_earlier_rows_win_however_late_they_are_seen(spark, tmp_path):
    allow = spark.createDataFrame([("A", dt.date(2024, 1, 1), None)], "country string, added_on date, note string")
    first, second = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 5)
    seen = [dt.datetime(2024, 3, day) for day in range(1, 5)]
    waves = [  # one delivery split over two waves, its later rows first; another seen before an earlier one
        [("f2", 9, second, "A", "01/01/2024", "x", "900", seen[0]), ("f2", 8, second, "A", "02/01/2024", "x", "8", seen[0])],
        [("f2", 2, second, "A", "01/01/2024", "x", "200", seen[1]), ("f2", 10, second, "A", "02/01/2024", "x", "9", seen[1])],
        [("f1", 5, first, "A", "03/01/2024", "x", "3", seen[2])],
        [("f1", 4, first, "A", "02/01/2024", "x", "8", seen[3]), ("f2", 3, second, "A", "03/01/2024", "x", "7", seen[3])],
    ]
    landing, table, totals = (str(tmp_path / name) for name in ("landing", "table", "totals"))
    after = []
    for rows in waves:
        spark.createDataFrame(rows, SCHEMA + ", seen_at timestamp_ntz").write.mode("append").parquet(landing)
        for _ in range(2):  # the second start finds nothing new
            loader.start_loader(spark, landing, allow, table, str(tmp_path / "ck"), seen="seen_at").awaitTermination()
        loader.start_daily_totals(spark, table, totals, str(tmp_path / "ck_totals")).awaitTermination()
        after.append({r.date.day: (r.value, r.restated) for r in loader.loaded_panel(spark, table).collect()})
    assert after == [
        {1: (900.0, False), 2: (8.0, False)},
        {1: (200.0, True), 2: (8.0, False)},
        {1: (200.0, True), 2: (8.0, False), 3: (3.0, False)},
        {1: (200.0, True), 2: (8.0, True), 3: (3.0, False)},
    ]
    assert {r.date.day: r.daily_total for r in loader.current_totals(spark, totals).collect()} == {1: 200.0, 2: 8.0, 3: 3.0}
