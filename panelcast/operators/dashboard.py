"""What the dashboard of an entity plots, as one long table of values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Plotted forecasts and the column of the forecast table each comes from.
FORECAST_LINES = {"actual": "actual", "ARIMA": "arima", "RandomForest": "random_forest", "GradientBoosting": "gradient_boosting"}


def dashboard_points(panel: DataFrame, comparison: DataFrame, forecasts: DataFrame, drivers: DataFrame) -> DataFrame:
    """One row per plotted value: entity, section, date, name, value, rank_position.

    Sections are ``emissions`` (daily totals), ``accuracy`` (R² of each model),
    ``forecast`` (actual and predicted days) and ``drivers`` (features by mean
    absolute influence, numbered from the largest).  Missing values give no row.
    """
    def points(rows: DataFrame, section: str, name: Column, value: Column, date: Column | None = None,
               rank: Column | None = None) -> DataFrame:
        return rows.select("entity", F.lit(section).alias("section"), (F.lit(None) if date is None else date).cast("date").alias("date"),
                           name.alias("name"), value.alias("value"),
                           (F.lit(None) if rank is None else rank).cast("int").alias("rank_position")).where("value is not null")

    day = F.col("date")
    totals = panel.groupBy("entity", "date").agg(F.sum("value").alias("total"))
    lines = forecasts.select("entity", "date", F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), F.col(column).alias("value")) for name, column in FORECAST_LINES.items()])).alias("line"))
    place = F.row_number().over(Window.partitionBy("entity").orderBy(F.desc("mean_abs_shap"), "feature"))
    return (points(totals, "emissions", F.lit("total"), F.col("total"), day)
            .unionByName(points(comparison, "accuracy", F.col("model"), F.col("r2")))
            .unionByName(points(lines, "forecast", F.col("line.name"), F.col("line.value"), day))
            .unionByName(points(drivers, "drivers", F.col("feature"), F.col("mean_abs_shap"), rank=place)))
