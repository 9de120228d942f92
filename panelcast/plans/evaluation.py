"""Evaluation jobs over a stored predictions table (entity, date, model, actual, prediction)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import evaluation as ev
from panelcast.sources.tables import model_predictions


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R², RMSE, MAE and MAPE of every model for every entity."""
    return ev.regression_metrics(model_predictions(spark, tables_dir))


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comparison table, rounded to four decimals half to even."""
    return ev.model_comparison(model_predictions(spark, tables_dir))


def best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity, the model with the highest rounded R²."""
    return ev.best_model(ev.model_comparison(model_predictions(spark, tables_dir)))


def forecast_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual beside each model's prediction on the tree models' hold-out dates."""
    return ev.forecast_table(model_predictions(spark, tables_dir))


# --- Equivalent SQL (DuckDB) ------------------------------------------------

_METRICS_CTE = """
u AS (SELECT entity, model, actual, prediction - actual AS e FROM model_predictions
      WHERE prediction IS NOT NULL),
g AS (SELECT entity, model, count(*) AS n, sum(e * e) AS sse, sum(abs(e)) AS sae,
             sum(abs(e) / greatest(abs(actual), 2.220446049250313e-16)) AS sape,
             avg(actual) AS ma, min(actual) AS mn, max(actual) AS mx, max(abs(e)) AS me
      FROM u GROUP BY 1, 2),
s AS (SELECT u.entity, u.model, sum((u.actual - g.ma) * (u.actual - g.ma)) AS sst
      FROM u JOIN g USING (entity, model) GROUP BY 1, 2),
m AS (SELECT entity, model, n,
             CASE WHEN n < 2 THEN NULL WHEN mn = mx THEN (CASE WHEN me = 0 THEN 1.0 ELSE 0.0 END)
                  ELSE 1 - sse / sst END AS r2,
             sqrt(sse / n) AS rmse, sae / n AS mae, 100 * sape / n AS mape
      FROM g JOIN s USING (entity, model))
"""

REGRESSION_METRICS_SQL = "WITH " + _METRICS_CTE + "SELECT * FROM m"

MODEL_COMPARISON_SQL = "WITH " + _METRICS_CTE + """
SELECT entity, model, round_even(r2, 4) AS r2, round_even(rmse, 4) AS rmse,
       round_even(mae, 4) AS mae, round_even(mape, 4) AS mape
FROM m
"""

BEST_MODEL_SQL = "WITH " + _METRICS_CTE + """,
c AS (SELECT entity, model, round_even(r2, 4) AS r2,
             CASE WHEN model LIKE 'ARIMA%' THEN 0 WHEN model = 'RandomForest' THEN 1
                  WHEN model = 'GradientBoosting' THEN 2 WHEN model = 'RegularizedBoosting' THEN 3
                  ELSE 4 END AS ord
      FROM m WHERE r2 IS NOT NULL)
SELECT entity, model, r2 FROM c
QUALIFY row_number() OVER (PARTITION BY entity ORDER BY r2 DESC, ord, model) = 1
"""

FORECAST_TABLE_SQL = """
WITH t AS (SELECT DISTINCT entity, date FROM model_predictions
           WHERE model IN ('RandomForest', 'GradientBoosting', 'RegularizedBoosting'))
SELECT t.entity, t.date,
       coalesce(avg(CASE WHEN p.model = 'RandomForest' THEN p.actual END),
                avg(CASE WHEN p.model = 'GradientBoosting' THEN p.actual END),
                avg(CASE WHEN p.model = 'RegularizedBoosting' THEN p.actual END)) AS actual,
       avg(CASE WHEN p.model LIKE 'ARIMA%' THEN p.prediction END) AS arima,
       avg(CASE WHEN p.model = 'RandomForest' THEN p.prediction END) AS random_forest,
       avg(CASE WHEN p.model = 'GradientBoosting' THEN p.prediction END) AS gradient_boosting,
       avg(CASE WHEN p.model = 'RegularizedBoosting' THEN p.prediction END) AS regularized_boosting
FROM t JOIN model_predictions p USING (entity, date)
GROUP BY t.entity, t.date
"""
