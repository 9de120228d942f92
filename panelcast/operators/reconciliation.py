"""Checks after a load: what the fact table lacks, and names lost to their spelling."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.cleaning import classify_rows, listed_names
from panelcast.session import ship_package

PANEL_KEY = ["date", "entity", "category"]


def reconcile_panels(expected: DataFrame, loaded: DataFrame) -> DataFrame:
    """Keys on which two panels disagree: missing, unexpected or changed.

    ``expected`` holds every key once, as :func:`clean_panel` returns it.  A
    key loaded several times disagrees if any of its values does, and shows
    such a value.  A key with a NULL part equals no other key.  Both sides are
    reduced by key first, so the join meets one row per key on each.
    """
    left = expected.select(*PANEL_KEY, F.col("value").alias("expected_value"), F.lit(True).alias("_expected"))
    right = loaded.groupBy(*PANEL_KEY).agg(
        F.min("value").alias("_low"), F.max("value").alias("_high"),
        F.bool_or(F.col("value").isNull()).alias("_unknown"))
    joined = left.join(right, on=PANEL_KEY, how="full_outer")
    expected_value, low, high = F.col("expected_value"), F.col("_low"), F.col("_high")
    same = ~F.col("_unknown") & (low == expected_value) & (high == expected_value)
    status = (F.when(F.col("_unknown").isNull(), "missing")
              .when(F.col("_expected").isNull(), "unexpected")
              .when(~F.coalesce(same, F.lit(False)), "changed"))
    return joined.select(
        *PANEL_KEY, status.alias("status"), "expected_value",
        F.when(low == expected_value, F.when(high != expected_value, high)).otherwise(low).alias("loaded_value"),
    ).where(F.col("status").isNotNull())


def fold_names(names: pd.Series) -> pd.Series:
    """Names without outer white space, letter case and Unicode form; NULL stays NULL."""
    def fold(name: str) -> str:
        decomposed = unicodedata.normalize("NFD", name.strip())
        return unicodedata.normalize("NFD", decomposed.casefold())

    return names.map(fold, na_action="ignore")


def near_miss_names(raw: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Unlisted countries that differ from a listed one in white space, case or Unicode form only.

    One row per pair of spellings, with the number of complete rows lost to
    it.  Rows are counted per spelling first; only distinct spellings are
    folded and joined.
    """
    ship_package(raw.sparkSession)
    folded = F.pandas_udf(fold_names, "string")
    lost = (classify_rows(raw, allowlist).where(F.col("complete") & ~F.col("listed"))
            .groupBy("country").agg(F.count(F.lit(1)).alias("rows_lost")))
    spelled = lost.select("country", "rows_lost", folded("country").alias("_name"))
    listed = listed_names(allowlist).select(F.col("_listed").alias("listed_country"), folded("_listed").alias("_name"))
    return spelled.join(listed, on="_name").select("country", "listed_country", "rows_lost")
