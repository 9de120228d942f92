"""Daily series per entity: totals, dense calendars, interpolation and gaps.

A series is one row per (entity, day), so its size is bounded by the calendar
(a century is under 37,000 days) however many fact rows feed it.  All windows
here are partitioned by entity over that bounded series; the raw rows of a
hot entity are summed to days by a partial aggregate before any window runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def by_date() -> Window:
    """Each entity's rows in date order."""
    return Window.partitionBy("entity").orderBy("date")


def whole_entity() -> Window:
    """All rows of an entity, unordered."""
    return Window.partitionBy("entity")


def daily_series(panel: DataFrame) -> DataFrame:
    """One row per (entity, observed date): y = sum of value over categories."""
    return panel.groupBy("entity", "date").agg(F.sum("value").alias("y"))


def _expand_gaps(series: DataFrame, interpolate: bool) -> DataFrame:
    """Emit each observed day followed by the missing days up to the next one.

    Runs in one pass: ``lead`` finds the next observed day, and
    ``posexplode(sequence(...))`` generates the days in between.
    """
    nxt_date = F.lead("date").over(by_date())
    nxt_y = F.lead("y").over(by_date())
    with_next = series.select("entity", "date", "y", nxt_date.alias("_next"), nxt_y.alias("_next_y"))
    gap = F.coalesce(F.datediff("_next", "date"), F.lit(1))
    expanded = with_next.select(
        "entity", "date", "y", "_next_y", gap.alias("_gap"),
        F.posexplode(F.sequence(F.lit(0), gap - 1)).alias("_step", "_unused"),
    )
    day = F.date_add("date", F.col("_step"))
    filled = F.col("_step") > 0
    if interpolate:
        value = F.when(filled, F.col("y") + (F.col("_next_y") - F.col("y")) * F.col("_step") / F.col("_gap")
                       ).otherwise(F.col("y"))
        return expanded.select("entity", day.alias("date"), value.alias("y"), filled.alias("is_filled"))
    value = F.when(filled, F.lit(None).cast("double")).otherwise(F.col("y"))
    return expanded.select("entity", day.alias("date"), value.alias("y"), filled.alias("is_missing"))


def densify_daily(series: DataFrame) -> DataFrame:
    """Every day from each entity's first to last observed date; y NULL on missing days."""
    return _expand_gaps(series, interpolate=False)


def interpolate_gaps(series: DataFrame) -> DataFrame:
    """Dense series with missing days filled linearly in time and flagged ``is_filled``."""
    return _expand_gaps(series, interpolate=True)


def dense_series(panel: DataFrame) -> DataFrame:
    """Panel to the interpolated dense daily series (entity, date, y, is_filled)."""
    return interpolate_gaps(daily_series(panel))


def gap_summary(series: DataFrame, min_days: int = 90) -> DataFrame:
    """Per entity: observed range, observed and missing days, longest gap, eligibility."""
    gap = F.datediff(F.lead("date").over(by_date()), F.col("date")) - 1
    with_gap = series.select("entity", "date", gap.alias("_gap"))
    summary = with_gap.groupBy("entity").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("observed_days"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("long").alias("longest_gap"),
    )
    span = F.datediff("last_date", "first_date") + 1
    return summary.select(
        "entity", "first_date", "last_date", "observed_days",
        (span - F.col("observed_days")).cast("long").alias("missing_days"),
        "longest_gap",
        (span >= min_days).alias("eligible"),
    )
