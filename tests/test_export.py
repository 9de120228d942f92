"""The dashboard export and refresh on a small table folder built by the test (values made up)."""

import datetime as dt

import numpy as np
import pytest

from panelcast.plans import io


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    rng = np.random.default_rng(0)
    rows, n = [], 0
    for entity, level in (("North", 50.0), ("South", 20.0)):
        for d in range(140):
            day = dt.date(2024, 1, 1) + dt.timedelta(days=d)
            for sector, share in (("Electricity", 0.6), ("Shipping", 0.4)):
                n += 1
                value = level * share * (1.2 if day.weekday() >= 5 else 1.0) + float(rng.normal(0, 0.1))
                rows.append((n, day, entity, sector, value))
    spark.createDataFrame(rows, "id bigint, date date, country string, sector string, mtco2_per_day double") \
        .write.parquet(str(folder / "daily_emissions.parquet"))
    spark.createDataFrame([("North", dt.date(2024, 5, 1), "RandomForest", 1.0, 1.1),
                           ("North", dt.date(2024, 5, 2), "RandomForest", 2.0, 1.9)],
                          "entity string, date date, model string, actual double, prediction double") \
        .write.parquet(str(folder / "model_predictions.parquet"))
    return str(folder)


def test_export_writes_eight_tables(spark, tables_dir, tmp_path):
    manifest = {r["table"]: r for r in io.export_results(spark, tables_dir, out_dir=str(tmp_path / "out")).collect()}
    assert set(manifest) == {"panel", "model_comparison_all", "forecasts_all", "shap_all", "model_comparison",
                             "forecasts", "feature_importance", "shap_importance"}
    assert manifest["panel"]["rows"] == 2 * 140 * 2
    assert manifest["shap_all"]["rows"] == 2 * 7 and manifest["feature_importance"]["rows"] == 7

    def columns(name):
        return spark.read.option("header", True).csv(manifest[name]["path"]).columns

    assert "entity" in columns("forecasts") and "entity" in columns("model_comparison_all")
    for name in ("model_comparison", "feature_importance", "shap_importance"):
        assert "entity" not in columns(name)


def test_dashboard_refresh_uses_predicted_entity(spark, tables_dir):
    row = io.dashboard_refresh(spark, tables_dir).collect()[0]
    assert row["entity"] == "North" and row["days"] == 140 and row["chart_points"] == 140
    assert row["best_model"] == "RandomForest"
