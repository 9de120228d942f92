"""Forecasts beyond the last observed day, one day feeding the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.features import LAGS, ROLL_DAYS
from panelcast.operators.mllib_trees import fit_forest

HORIZON = 30
DAYS_PER_STAGE = 10
DIGITS = 9  # sums of doubles differ in their last digits from run to run


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _with_features(state: DataFrame, date: Column) -> DataFrame:
    """``state`` with the model features of ``date``, from ``past``: the values up to the day before it."""
    week, mean = F.slice("past", -ROLL_DAYS, ROLL_DAYS), F.col("roll_mean_7")
    known = state.withColumn("roll_mean_7", _total(week) / ROLL_DAYS)
    return known.withColumns({
        "roll_std_7": F.sqrt(_total(F.transform(week, lambda y: (y - mean) * (y - mean))) / (ROLL_DAYS - 1)),
        "dayofweek": F.weekday(date), "month": F.month(date), **{f"lag_{lag}": F.element_at("past", -lag) for lag in LAGS}})


def forecast_ahead(rows: DataFrame, horizon: int = HORIZON, **forest) -> DataFrame:
    """``horizon`` days after each entity's last one: entity, horizon, date, prediction.

    ``rows`` are model rows (target ``y`` and features per entity and day,
    without gaps).  One forest learns from all of them.  It then predicts the next day of every
    entity at once; that forecast counts as observed for the days after it.
    Training reads ``rows`` many times, so pass a stored table.  Without rows
    there is no forecast.
    """
    if rows.isEmpty():
        return rows.sparkSession.createDataFrame([], "entity string, horizon int, date date, prediction double")
    model, assembler = fit_forest(rows, **forest)
    least, most = rows.agg(F.min("y"), F.max("y")).first()
    last = F.max("date").over(Window.partitionBy("entity"))
    recent = rows.select("entity", "date", "y", last.alias("last")).where(F.datediff("last", "date") < max(LAGS))
    state = recent.groupBy("entity", "last").agg(F.array_sort(F.collect_list(F.struct("date", "y")))["y"].alias("past"))
    for day in range(1, horizon + 1):
        known = _with_features(state, F.date_add("last", day))
        predicted = F.greatest(F.lit(least), F.least(F.lit(most), F.round("prediction", DIGITS)))
        state = model.transform(assembler.transform(known)).select(
            "entity", "last", F.concat("past", F.array(predicted)).alias("past"))
        if day % DAYS_PER_STAGE == 0:
            state = state.checkpoint()  # keeps the plan short
    days = state.select("entity", "last", F.posexplode(F.slice("past", -horizon, horizon)).alias("at", "prediction"))
    return days.select("entity", (F.col("at") + 1).alias("horizon"), F.date_add("last", F.col("at") + 1).alias("date"), "prediction")
