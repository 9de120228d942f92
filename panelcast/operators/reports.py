"""Reports over a panel (date, entity, category, value).

Every report aggregates first and only then applies a window, so windows see
one row per (entity, day), (entity, year) or (entity, category), never raw
fact rows.  Windows are partitioned by entity; the few global ones (grand
totals, global rank) run over one row per entity or category.

Functions taking ``entity`` filter to that entity when it is given and group
by entity otherwise, so the single-entity reports and their all-entity
variants share one implementation.  Rounding is half away from zero and is
applied last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.numeric import round_half_away, safe_pct
from panelcast.functions.ranking import text_order, with_rank

# Calendar years the year pivot reports by default.
DEFAULT_YEARS = (2024, 2025, 2026)

# Sectors the category pivot reports by default, in column order.
DEFAULT_SECTORS = (
    "Electricity", "Manufacturing", "Road Transport", "Buildings",
    "Domestic Flights", "International Flights", "Shipping", "Agriculture",
)


def restrict(panel: DataFrame, entity: str | DataFrame | None) -> DataFrame:
    """Rows of one entity.

    ``entity`` is a name, a one-column DataFrame of names (kept by a semi
    join), or None for every entity.  No broadcast is forced: Spark
    broadcasts the names when their estimated size is under its threshold
    (a one-row frame always is) and shuffles otherwise.
    """
    if entity is None:
        return panel
    if isinstance(entity, DataFrame):
        names = entity.select(F.col(entity.columns[0]).alias("_entity"))
        return panel.join(names, panel["entity"] == names["_entity"], "left_semi")
    return panel.where(F.col("entity") == F.lit(entity))


def largest_entity(panel: DataFrame) -> DataFrame:
    """A one-row DataFrame holding the entity with the largest total (ties by name).

    Used as the default subject of the single-entity reports.  It stays lazy:
    callers semi-join it, nothing is collected.
    """
    totals = panel.groupBy("entity").agg(F.sum("value").alias("_total"))
    return totals.orderBy(F.desc("_total"), "entity").limit(1).select("entity")


def daily_totals(panel: DataFrame) -> DataFrame:
    """One row per (entity, date): the sum of value over categories."""
    return panel.groupBy("entity", "date").agg(F.sum("value").alias("daily_total"))


def entity_totals(panel: DataFrame) -> DataFrame:
    """Total (1 dp) and mean per fact row (3 dp) for each entity."""
    return panel.groupBy("entity").agg(
        round_half_away(F.sum("value"), 1).alias("total_value"),
        round_half_away(F.avg("value"), 3).alias("mean_row_value"),
    )


def category_breakdown(panel: DataFrame, entity: str | DataFrame | None = None) -> DataFrame:
    """Each category's total (1 dp) and its percentage of the entity total (1 dp)."""
    per_category = restrict(panel, entity).groupBy("entity", "category").agg(F.sum("value").alias("_sum"))
    entity_sum = F.sum("_sum").over(Window.partitionBy("entity"))
    return per_category.select(
        "entity", "category",
        round_half_away(F.col("_sum"), 1).alias("total_value"),
        round_half_away(safe_pct(F.col("_sum"), entity_sum), 1).alias("pct_of_entity"),
    )


def _month(date: Column) -> Column:
    return F.date_format(date, "yyyy-MM")


def monthly_totals(panel: DataFrame, entity: str | DataFrame | None = None) -> DataFrame:
    """Monthly totals (1 dp) per entity; months without rows are absent."""
    return (restrict(panel, entity)
            .groupBy("entity", F.trunc("date", "month").alias("_m"))
            .agg(F.sum("value").alias("_sum"))
            .select("entity", _month(F.col("_m")).alias("month"),
                    round_half_away(F.col("_sum"), 1).alias("total_value")))


def rolling_average(panel: DataFrame, entity: str | DataFrame | None = None, rows: int = 30) -> DataFrame:
    """Daily totals and their mean over the last ``rows`` observed days (both 2 dp).

    The frame counts observed rows, not calendar days, so it spans gaps.
    """
    daily = daily_totals(restrict(panel, entity))
    frame = Window.partitionBy("entity").orderBy("date").rowsBetween(-(rows - 1), 0)
    return daily.select(
        "entity", "date",
        round_half_away(F.col("daily_total"), 2).alias("daily_total"),
        round_half_away(F.avg("daily_total").over(frame), 2).alias(f"rolling_{rows}_avg"),
    )


def _year_over_year(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rounded yearly totals and change from the rounded total of year - 1."""
    w = Window.partitionBy(*keys).orderBy("year")
    previous = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("total_value").over(w))
    change = round_half_away(safe_pct(F.col("total_value") - previous, previous), 2)
    return totals.select(*keys, "year", "total_value", change.alias("yoy_change_pct"))


def yearly_change(panel: DataFrame, entity: str | DataFrame | None = None,
                  by_category: bool = False) -> DataFrame:
    """Yearly totals (0 dp) and % change from the previous calendar year (2 dp).

    Uses the rounded totals; NULL when year - 1 has no rows or its total is 0.
    """
    keys = ["entity", "category"] if by_category else ["entity"]
    totals = (restrict(panel, entity)
              .groupBy(*keys, F.year("date").alias("year"))
              .agg(round_half_away(F.sum("value"), 0).alias("total_value")))
    return _year_over_year(totals, keys)


def weekday_pattern(panel: DataFrame, entity: str | DataFrame | None = None) -> DataFrame:
    """Mean daily total (2 dp) per weekday, Monday = 0."""
    daily = daily_totals(restrict(panel, entity))
    return (daily.groupBy("entity", F.weekday("date").alias("weekday_no"),
                          F.date_format("date", "EEEE").alias("weekday"))
            .agg(round_half_away(F.sum("daily_total") / F.count(F.lit(1)), 2).alias("avg_daily_total"))
            .select("entity", "weekday", "weekday_no", "avg_daily_total"))


def top_days(panel: DataFrame, entity: str | DataFrame | None = None, k: int = 5) -> DataFrame:
    """The ``k`` largest rounded daily totals per entity, ties by earlier date.

    ``row_number() <= k`` lets Spark cut each partition to its top ``k``
    before the shuffle.
    """
    daily = daily_totals(restrict(panel, entity)).select(
        "entity", "date", round_half_away(F.col("daily_total"), 2).alias("daily_total"))
    w = Window.partitionBy("entity").orderBy(F.desc("daily_total"), "date")
    return (daily.withColumn("rank_position", F.row_number().over(w))
            .where(F.col("rank_position") <= k)
            .select("entity", "rank_position", "date", "daily_total"))


def entity_rank_share(panel: DataFrame) -> DataFrame:
    """Each entity's total (1 dp), share of the grand total (1 dp) and rank.

    The rank orders unrounded totals; ties share a rank and leave gaps.
    """
    totals = panel.groupBy("entity").agg(F.sum("value").alias("_sum"))
    everything = totals.select(F.sum("_sum")).scalar()
    # Rounding keeps an entity in its bucket although sums of doubles differ in their last digits.
    ranked = with_rank(totals, "rank_position", F.desc("_sum"), -F.round("_sum", 6))
    return ranked.select(
        "entity",
        round_half_away(F.col("_sum"), 1).alias("total_value"),
        round_half_away(safe_pct(F.col("_sum"), everything), 1).alias("pct_of_total"),
        "rank_position",
    )


def priority_sources(panel: DataFrame) -> DataFrame:
    """Every (entity, category) with its total, rank and the running share of all emissions.

    Ties share a rank and the running share; the share is null if everything sums to 0.
    """
    totals = panel.groupBy("entity", "category").agg(F.sum("value").alias("total_value"))
    everything = totals.select(F.sum("total_value")).scalar()
    # Rounding keeps a source in its bucket although sums of doubles differ in their last digits.
    ranked = with_rank(totals, "rank_position", F.desc("total_value"), -F.round("total_value", 6), running=F.col("total_value"))
    return ranked.select("entity", "category", "total_value", "rank_position",
                         safe_pct(F.col("running"), everything).alias("running_pct"))


def year_to_date_change(panel: DataFrame) -> DataFrame:
    """This year's emissions against the same days of last year, by entity and category.

    The year is that of the entity's last date, ``as_of``.  Only days with rows
    in both years count, so 29 February never does.  ``contribution_pct`` is
    the category's part in the percentage change of the entity's compared total.
    """
    last = panel.groupBy("entity").agg(F.max("date").alias("as_of"))
    years_ago = F.year("as_of") - F.year("date")
    both = panel.join(last, "entity").where(years_ago.isin(0, 1))
    days = both.groupBy("entity", "category", "as_of", F.month("date").alias("month"), F.day("date").alias("day")).agg(
        F.sum(F.when(years_ago == 0, F.col("value"))).alias("now"), F.sum(F.when(years_ago == 1, F.col("value"))).alias("before"))
    compared = days.where("now is not null and before is not null").groupBy("entity", "category", "as_of").agg(
        F.count("*").alias("days_compared"), F.sum("now").alias("this_year"), F.sum("before").alias("last_year"))
    whole = F.sum("last_year").over(Window.partitionBy("entity"))
    return compared.withColumn("contribution_pct", safe_pct(F.col("this_year") - F.col("last_year"), whole))


def year_pivot(panel: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """One row per entity, a 1 dp total column per year, 0 where absent."""
    year = F.year("date")
    return panel.groupBy("entity").agg(*[
        round_half_away(F.sum(F.when(year == y, F.col("value")).otherwise(F.lit(0.0))), 1).alias(f"yr_{y}")
        for y in years
    ])


def category_column(category: str) -> str:
    return category.lower().replace(" ", "_")


def category_pivot(panel: DataFrame, categories: Sequence[str] = DEFAULT_SECTORS) -> DataFrame:
    """One row per entity, a 1 dp total column per category, 0 where absent."""
    return panel.groupBy("entity").agg(*[
        round_half_away(F.sum(F.when(F.col("category") == c, F.col("value")).otherwise(F.lit(0.0))), 1)
        .alias(category_column(c))
        for c in categories
    ])


def slice_panel(panel: DataFrame, entity: str | DataFrame | None,
                categories: Sequence[str] | None = None) -> DataFrame:
    """Rows of one entity within the chosen categories (all when None)."""
    rows = restrict(panel, entity)
    if categories is not None:
        rows = rows.where(F.col("category").isin(list(categories))) if categories else rows.where(F.lit(False))
    return rows.select("date", "entity", "category", "value")


def slice_daily_totals(panel: DataFrame, entity: str | DataFrame | None,
                       categories: Sequence[str] | None = None) -> DataFrame:
    """Unrounded daily totals of a slice; days without rows stay absent."""
    return (slice_panel(panel, entity, categories).groupBy("date")
            .agg(F.sum("value").alias("daily_total")))


def slice_kpis(panel: DataFrame, entity: str | DataFrame | None,
               categories: Sequence[str] | None = None) -> DataFrame:
    """Total (0 dp), mean daily total (2 dp) and day count of a slice; one row."""
    daily = slice_daily_totals(panel, entity, categories)
    return daily.agg(
        round_half_away(F.coalesce(F.sum("daily_total"), F.lit(0.0)), 0).alias("total_value"),
        round_half_away(F.avg("daily_total"), 2).alias("mean_daily_total"),
        F.count(F.lit(1)).alias("days"),
    )


def global_category_share(panel: DataFrame) -> DataFrame:
    """Each category's total (1 dp) and share of all rows (1 dp)."""
    per_category = panel.groupBy("category").agg(F.sum("value").alias("_sum"))
    grand = F.sum("_sum").over(Window.partitionBy())
    return per_category.select(
        "category",
        round_half_away(F.col("_sum"), 1).alias("total_value"),
        round_half_away(safe_pct(F.col("_sum"), grand), 1).alias("pct_of_total"),
    )


def category_share_over_time(panel: DataFrame) -> DataFrame:
    """Each category's share of the monthly total over all entities."""
    per = panel.groupBy(F.trunc("date", "month").alias("_m"), "category").agg(F.sum("value").alias("_sum"))
    month_sum = F.sum("_sum").over(Window.partitionBy("_m"))
    return per.select(
        _month(F.col("_m")).alias("month"), "category",
        round_half_away(F.col("_sum"), 1).alias("total_value"),
        round_half_away(safe_pct(F.col("_sum"), month_sum), 1).alias("pct_of_month"),
    )


def category_share_by_entity_month(panel: DataFrame) -> DataFrame:
    """Each category's share of its entity's monthly total."""
    per = (panel.groupBy("entity", F.trunc("date", "month").alias("_m"), "category")
           .agg(F.sum("value").alias("_sum")))
    month_sum = F.sum("_sum").over(Window.partitionBy("entity", "_m"))
    return per.select(
        "entity", _month(F.col("_m")).alias("month"), "category",
        round_half_away(F.col("_sum"), 1).alias("total_value"),
        round_half_away(safe_pct(F.col("_sum"), month_sum), 1).alias("pct_of_month"),
    )


def dimension_values(fact: DataFrame) -> DataFrame:
    """Distinct entities and categories with their 1-based sorted position.

    Strings compare by Unicode code point (Spark's binary collation).
    """
    pairs = fact.select(F.explode(F.array(
        F.struct(F.lit("entity").alias("dimension"), F.col("country").alias("value")),
        F.struct(F.lit("category").alias("dimension"), F.col("sector").alias("value")),
    )).alias("d")).select("d.dimension", "d.value").distinct()
    return with_rank(pairs, "position", F.asc("value"), text_order(F.col("value")), ["dimension"])


def run_reports(panel: DataFrame, entity: str | DataFrame) -> dict[str, DataFrame]:
    """The seven named single-entity reports, lazily, by name."""
    return {
        "entity_totals": entity_totals(panel),
        "category_breakdown": category_breakdown(panel, entity).drop("entity"),
        "monthly_trend": monthly_totals(panel, entity).drop("entity"),
        "rolling_average": rolling_average(panel, entity).drop("entity"),
        "yearly_change": yearly_change(panel, entity).drop("entity"),
        "weekday_pattern": weekday_pattern(panel, entity).drop("entity"),
        "top_days": top_days(panel, entity).drop("entity"),
    }
