"""Result files for the dashboard: preference order, empty fallback and CSV round trip."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators.dashboard import dashboard_points
from panelcast.plans import io
from panelcast.sources.results import RESULT_TABLES, read_result, write_result

SCHEMA = T.StructType([T.StructField("entity", T.StringType()), T.StructField("r2", T.DoubleType())])


EXAMPLES = {  # made-up results of two entities
    "panel": [(dt.date(2024, 1, 1), "A", "x", 1.0), (dt.date(2024, 1, 1), "A", "y", 2.0), (dt.date(2024, 1, 2), "B", "x", 4.0)],
    "model_comparison": [("A", "ARIMA(1, 1, 2)", None, 1.0, 1.0, 5.0), ("A", "RandomForest", 0.5, 1.0, 1.0, 5.0)],
    "forecasts": [("A", dt.date(2024, 1, 3), 1.0, None, 1.5, 2.5, 9.0)],
    "feature_importance": [("A", "lag_1", 1.0)],
    "shap_importance": [("A", "lag_1", 0.5), ("A", "month", 0.5), ("A", "lag_7", 0.75), ("C", "lag_1", 0.0)],
}


def test_every_result_table_reads_back_typed(spark, tmp_path):
    for name, rows in EXAMPLES.items():
        table = spark.createDataFrame(rows, RESULT_TABLES[name].schema)
        assert read_result(spark, str(tmp_path), name).collect() == []
        write_result(table.where("entity = 'A'"), str(tmp_path), name, one_entity=True)
        alone = read_result(spark, str(tmp_path), name)
        assert alone.schema == table.schema and alone.count() == table.where("entity = 'A'").count()
        assert {r.entity for r in alone.collect()} == ({"A"} if RESULT_TABLES[name].keeps_entity else {None})
        write_result(table.select(*reversed(table.columns)), str(tmp_path), name)
        both = read_result(spark, str(tmp_path), name)
        assert both.schema == table.schema and sorted(map(str, both.collect())) == sorted(map(str, table.collect()))
    for action in (lambda: read_result(spark, str(tmp_path), "nothing"), lambda: write_result(table, str(tmp_path), "nothing")):
        with pytest.raises(ValueError):
            action()


def test_dashboard_holds_every_plotted_value(spark, tmp_path):
    tables = [spark.createDataFrame(EXAMPLES[name], RESULT_TABLES[name].schema)
              for name in ("panel", "model_comparison", "forecasts", "shap_importance")]
    day = dt.date(2024, 1, 3)
    want = {
        ("A", "emissions", dt.date(2024, 1, 1), "total", 3.0, None), ("B", "emissions", dt.date(2024, 1, 2), "total", 4.0, None),
        ("A", "accuracy", None, "RandomForest", 0.5, None),
        ("A", "forecast", day, "actual", 1.0, None), ("A", "forecast", day, "RandomForest", 1.5, None),
        ("A", "forecast", day, "GradientBoosting", 2.5, None),
        ("A", "drivers", None, "lag_7", 0.75, 1), ("A", "drivers", None, "lag_1", 0.5, 2), ("A", "drivers", None, "month", 0.5, 3),
        ("C", "drivers", None, "lag_1", 0.0, 1),
    }
    assert {tuple(r) for r in dashboard_points(*tables).collect()} == want

    # Files of one entity, one table missing: the other sections are served, and nothing is written.
    for name, table in zip(("panel", "model_comparison", "shap_importance"), (tables[0], tables[1], tables[3])):
        write_result(table.where(F.col("entity") == "A"), str(tmp_path), name, one_entity=True)
    before = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    got = {tuple(r) for r in io.entity_dashboard(spark, "", "A", str(tmp_path)).collect()}
    assert got == {row for row in want if row[0] == "A" and row[1] != "forecast"}
    assert before == {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
