"""Model jobs: stationarity, ARIMA, tree forecasts, importance, SHAP and back-tests.

Every job builds the dense daily series of the fact table with Spark, then
runs the per-entity fits of :mod:`panelcast.operators.forecasting` as one
grouped job.  The all-entity back-test fits each model once, checkpoints the
long result table in the cluster's checkpoint folder, and derives every
output (forecasts, metrics, importance, SHAP) from that checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import evaluation as ev
from panelcast.operators import forecasting as fc
from panelcast.operators import reports as rep
from panelcast.operators import series as se
from panelcast.operators.ahead import forecast_ahead
from panelcast.operators.explanations import explain_forest
from panelcast.operators.features import FEATURES, eligible_series, model_rows
from panelcast.operators.linear_forecast import linear_lag_predictions
from panelcast.operators.mllib_trees import fit_forest, mllib_tree_predictions, mllib_trees
from panelcast.plans.series import TRAINING_COLUMNS, model_training_rows
from panelcast.session import run_dir
from panelcast.sources.csv_files import write_result_csv
from panelcast.sources.tables import read_panel

EXPLANATIONS = "entity string, date date, feature string, contribution double, base_value double, prediction double"


def _dense(spark: SparkSession, tables_dir: str, entity: str | DataFrame | None = None) -> DataFrame:
    panel = read_panel(spark, tables_dir)
    if entity is not None:
        panel = rep.restrict(panel, entity)
    return se.dense_series(panel)


def _results(spark: SparkSession, tables_dir: str, models: Iterable[str], explain: bool = False,
             entity: str | DataFrame | None = None, shap: bool = True) -> DataFrame:
    return fc.fit_entities(fc.model_input(_dense(spark, tables_dir, entity)), models=models, explain=explain, shap=shap)


def stationarity_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ADF test with constant on each entity's whole dense series."""
    return fc.stationarity(_dense(spark, tables_dir))


def arima_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ARIMA(p,1,q) candidates for p, q in {1, 2} per eligible entity, least AIC selected."""
    return fc.arima_candidates(_results(spark, tables_dir, ["arima"]))


def arima_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The selected ARIMA's multi-step forecast over each eligible entity's hold-out."""
    return fc.predictions(_results(spark, tables_dir, ["arima"]))


def random_forest_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random-forest predictions of each eligible entity's test days."""
    return fc.predictions(_results(spark, tables_dir, ["random_forest"]))


def gradient_boosting_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient-boosting predictions of each eligible entity's test days."""
    return fc.predictions(_results(spark, tables_dir, ["gradient_boosting"]))


def regularized_boosting_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of boosting with leaf shrinkage on each eligible entity's test days."""
    return fc.predictions(_results(spark, tables_dir, ["regularized_boosting"]))


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity importance of each feature in each eligible entity's forest."""
    return fc.ranked_scores(_results(spark, tables_dir, ["random_forest"], explain=True, shap=False),
                            "importance", "importance")


def shap_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute SHAP value per feature of each eligible entity's forest on its test rows."""
    return fc.ranked_scores(_results(spark, tables_dir, ["random_forest"], explain=True),
                            "shap", "mean_abs_shap")


def backtest_results(spark: SparkSession, tables_dir: str,
                     models: Iterable[str] = fc.DEFAULT_MODELS) -> DataFrame:
    """Fit every eligible entity once and checkpoint the long result table."""
    return _results(spark, tables_dir, models, explain=True).checkpoint(eager=True)


def backtest_all_entities(spark: SparkSession, tables_dir: str,
                          models: Iterable[str] = fc.DEFAULT_MODELS) -> DataFrame:
    """Back-test every eligible entity; returns the comparison table with each entity's best model flagged."""
    results = backtest_results(spark, tables_dir, models)
    comparison = ev.model_comparison(fc.predictions(results))
    best = ev.best_model(comparison).select("entity", F.col("model").alias("_best"))
    return (comparison.join(best, on="entity", how="left")
            .select("entity", "model", "r2", "rmse", "mae", "mape",
                    F.coalesce(F.col("model") == F.col("_best"), F.lit(False)).alias("is_best")))


def forecast_target_entity(spark: SparkSession, tables_dir: str, entity: str | None = None,
                           models: Iterable[str] = fc.DEFAULT_MODELS, engine: str = "grouped") -> DataFrame:
    """One entity's back-test: stationarity, ARIMA search and forecast, trees, metrics, best model.

    Defaults to the entity with the largest total.  One row per model with its
    rounded metrics, whether it is the best, and the ADF statistic and p-value
    of the entity's whole dense series.  ``engine="mllib"`` fits the forest and
    the booster with Spark MLlib (distributed training of one model) instead
    of the grouped kernels; ARIMA always uses the grouped kernel.
    """
    if engine not in ("grouped", "mllib"):
        raise ValueError(f"unknown engine {engine!r}")
    panel = read_panel(spark, tables_dir)
    if entity is not None and panel.where(F.col("entity") == entity).isEmpty():
        raise ValueError(f"no rows for entity {entity!r}")
    subject = entity if entity is not None else rep.largest_entity(panel)
    dense = se.dense_series(rep.restrict(panel, subject)).checkpoint(eager=True)
    adf = fc.stationarity(dense).select("entity", F.col("statistic").alias("adf_statistic"),
                                        F.col("p_value").alias("adf_p_value"))
    models = tuple(models)
    if engine == "mllib":
        trees = [m for m in models if m in ("random_forest", "gradient_boosting")]
        grouped = [m for m in models if m not in trees]
        predictions = mllib_tree_predictions(model_rows(dense), trees) if trees else None
        if grouped:
            extra = fc.predictions(fc.fit_entities(fc.model_input(dense), models=grouped, explain=False))
            predictions = extra if predictions is None else predictions.unionByName(extra)
    else:
        predictions = fc.predictions(fc.fit_entities(fc.model_input(dense), models=models, explain=False))
    comparison = ev.model_comparison(predictions)
    best = ev.best_model(comparison).select("entity", F.col("model").alias("_best"))
    return (comparison.join(best, on="entity", how="left").join(adf, on="entity", how="left")
            .select("entity", "model", "r2", "rmse", "mae", "mape",
                    F.coalesce(F.col("model") == F.col("_best"), F.lit(False)).alias("is_best"),
                    "adf_statistic", "adf_p_value"))


def linear_lag_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of a line through yesterday's and last week's total, per eligible entity."""
    return linear_lag_predictions(model_rows(_dense(spark, tables_dir)))


def _tree_backtest(rows: DataFrame, folder: str, digits: int) -> DataFrame:
    """Fit both tree models on stored ``rows``; write predictions, scores and importance under ``folder``."""
    spark = rows.sparkSession
    predictions, importance = mllib_trees(rows)
    predictions.write.parquet(f"{folder}/predictions")
    stored = spark.read.schema(predictions.schema).parquet(f"{folder}/predictions")
    write_result_csv(ev.model_comparison(stored, digits), f"{folder}/model_comparison", ["entity", "model"])
    write_result_csv(importance, f"{folder}/feature_importance", [F.desc("importance"), "feature"])
    return stored


def pooled_tree_backtest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One forest and one booster over all eligible entities; predictions of every hold-out day.

    Beside the predictions, ``out_dir`` (by default a fresh folder under the
    shared folder) receives the metrics per entity and model and the forest's
    feature importance.
    """
    return _tree_backtest(model_training_rows(spark, tables_dir), out_dir or run_dir(spark, "pooled_trees"), 4)


def explain_daily_forecasts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How far each feature moves the pooled forest's forecast of every hold-out day.

    The forest is that of :func:`pooled_tree_backtest`.  The mean absolute
    contribution per entity and feature is written under ``out_dir`` (by
    default a fresh folder under the shared folder), largest first.
    """
    folder = out_dir or run_dir(spark, "explained_forecasts")
    rows = model_training_rows(spark, tables_dir)
    train = rows.where(~F.col("is_test"))
    if train.isEmpty():
        return spark.createDataFrame([], EXPLANATIONS)
    forest, assembler = fit_forest(train)
    predicted = forest.transform(assembler.transform(rows.where("is_test"))).select("entity", "date", "prediction", *FEATURES)
    explained = explain_forest(forest, predicted).select("entity", "date", "feature", "contribution", "base_value", "prediction")
    explained.write.parquet(f"{folder}/contributions")
    stored = spark.read.schema(EXPLANATIONS).parquet(f"{folder}/contributions")
    drivers = stored.groupBy("entity", "feature").agg(F.avg(F.abs("contribution")).alias("mean_abs_contribution"))
    write_result_csv(drivers, f"{folder}/drivers", ["entity", F.desc("mean_abs_contribution"), "feature"])
    return stored


def forecast_next_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals of the 30 days after each eligible entity's last observed day."""
    return forecast_ahead(model_training_rows(spark, tables_dir))


def target_tree_forecast(spark: SparkSession, tables_dir: str, entity: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Forest and booster of one entity, trained on its own history; predictions of its hold-out days.

    Defaults to the eligible entity with the largest total.  Raises on an
    entity without rows; one with too short a history gives no predictions.
    Metrics and feature importance are written under ``out_dir``.
    """
    panel = read_panel(spark, tables_dir)
    if entity is not None and panel.where(F.col("entity") == entity).isEmpty():
        raise ValueError(f"no rows for entity {entity!r}")
    if entity is None:
        eligible = eligible_series(se.daily_series(panel)).where("eligible").select("entity")
        entity = rep.largest_entity(rep.restrict(panel, eligible))
    folder = out_dir or run_dir(spark, "target_trees")
    rows = model_rows(se.dense_series(rep.restrict(panel, entity))).select(*TRAINING_COLUMNS)
    rows.write.parquet(f"{folder}/model_rows")
    return _tree_backtest(spark.read.schema(rows.schema).parquet(f"{folder}/model_rows"), folder, 3)
