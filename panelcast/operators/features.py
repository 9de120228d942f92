"""Model features on the dense daily series, and the train/test split.

All features are window expressions over one ``partitionBy("entity")
.orderBy("date")`` specification, so Catalyst evaluates them in a single
Window operator after a single shuffle.  Because the series is dense, a row
offset equals a day offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.series import by_date, whole_entity

LAGS = (1, 7, 30)
ROLL_DAYS = 7
TRAIN_FRACTION = 0.8
MIN_FEATURE_ROWS = 60
WARM_UP_DAYS = max(LAGS)

FEATURES = ["lag_1", "lag_7", "lag_30", "roll_mean_7", "roll_std_7", "dayofweek", "month"]


def lag_columns(lags: Sequence[int] = LAGS) -> list[Column]:
    return [F.lag("y", k).over(by_date()).alias(f"lag_{k}") for k in lags]


def rolling_columns(days: int = ROLL_DAYS) -> list[Column]:
    """Mean and sample standard deviation of the ``days`` days before today.

    NULL unless all ``days`` days exist.
    """
    frame = by_date().rowsBetween(-days, -1)
    full = F.count("y").over(frame) == days
    return [
        F.when(full, F.avg("y").over(frame)).alias(f"roll_mean_{days}"),
        F.when(full, F.stddev_samp("y").over(frame)).alias(f"roll_std_{days}"),
    ]


def calendar_columns() -> list[Column]:
    """Day of week with Monday = 0, and month 1 to 12."""
    return [F.weekday("date").alias("dayofweek"), F.month("date").alias("month")]


def lag_features(dense: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    return dense.select("entity", "date", "y", *lag_columns(lags))


def rolling_features(dense: DataFrame, days: int = ROLL_DAYS) -> DataFrame:
    return dense.select("entity", "date", "y", *rolling_columns(days))


def calendar_features(dense: DataFrame) -> DataFrame:
    return dense.select("entity", "date", *calendar_columns())


def with_split(dense: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Dense rows plus ``first_date``, ``dense_days`` and ``split_date`` of their entity.

    ``split_date = first_date + floor(fraction * dense_days)`` in double
    precision.  Whole-entity windows reuse the series' partitioning, so the
    split needs no join.
    """
    first = F.min("date").over(whole_entity())
    n = F.count(F.lit(1)).over(whole_entity())
    return (dense.withColumn("first_date", first)
            .withColumn("dense_days", n)
            .withColumn("split_date",
                        F.date_add("first_date", F.floor(F.lit(float(fraction)) * F.col("dense_days")).cast("int"))))


def feature_table(dense: DataFrame, fraction: float = TRAIN_FRACTION, keep_split: bool = False) -> DataFrame:
    """Target, lags, rolling statistics and calendar numbers, without warm-up rows.

    With ``keep_split`` the split columns and ``is_test`` (date > split_date,
    the trees' boundary) are kept.
    """
    base = with_split(dense, fraction) if keep_split else dense
    split_cols = ["first_date", "dense_days", "split_date"] if keep_split else []
    table = base.select("entity", "date", "y", "is_filled", *lag_columns(), *rolling_columns(),
                        *calendar_columns(), *split_cols)
    table = table.where(F.col("lag_30").isNotNull() & F.col("roll_mean_7").isNotNull()
                        & F.col("roll_std_7").isNotNull() & F.col("lag_7").isNotNull()
                        & F.col("lag_1").isNotNull())
    if keep_split:
        table = table.withColumn("is_test", F.col("date") > F.col("split_date"))
    return table


def eligible_series(dense: DataFrame, min_feature_rows: int = MIN_FEATURE_ROWS) -> DataFrame:
    """One row per entity: dense days, feature rows (n - 30, at least 0) and eligibility."""
    per = dense.groupBy("entity").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    n = (F.datediff("_last", "_first") + 1).cast("long")
    feature_rows = F.greatest(F.lit(0).cast("long"), n - WARM_UP_DAYS)
    return per.select("entity", n.alias("dense_days"), feature_rows.alias("feature_rows"),
                      (feature_rows >= min_feature_rows).alias("eligible"))


def split_series(dense: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Per entity: dense days, split date, train days (before it) and test days (from it)."""
    per = dense.groupBy("entity").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    n = (F.datediff("_last", "_first") + 1).cast("long")
    k = F.floor(F.lit(float(fraction)) * n).cast("long")
    return per.select(
        "entity", n.alias("dense_days"),
        F.date_add("_first", k.cast("int")).alias("split_date"),
        k.alias("train_days"), (n - k).alias("test_days"))


def model_rows(dense: DataFrame, fraction: float = TRAIN_FRACTION,
               min_days: int = MIN_FEATURE_ROWS + WARM_UP_DAYS) -> DataFrame:
    """Feature rows of eligible entities (at least ``min_days`` dense days), flagged is_test."""
    table = feature_table(dense, fraction, keep_split=True)
    return table.where(F.col("dense_days") >= min_days)
