"""Rounding and ratio helpers.

Reports round half away from zero (as SQL ``ROUND`` does); model metrics round
half to even (as the export of the comparison table does).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(c: Column, digits: int) -> Column:
    return F.round(c, digits)


def round_half_even(c: Column, digits: int) -> Column:
    return F.bround(c, digits)


def safe_pct(part: Column, whole: Column) -> Column:
    """100 * part / whole, NULL when whole is 0 or NULL."""
    return F.when(whole != 0, F.lit(100.0) * part / whole)
