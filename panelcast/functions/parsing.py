"""Parsing of raw export text into dates and numbers.

Both parsers are plain Catalyst expressions (regex guard plus ``try_*``), so
they run inside whole-stage codegen and never raise on dirty input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first dates with one- or two-digit day and month, and ISO dates.
DAY_FIRST_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# A plain decimal number with optional sign and exponent; white space around
# it is ignored.  Comma decimals, words and infinities do not match.
DECIMAL_NUMBER = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first_date(text: Column | str) -> Column:
    """``d/M/yyyy`` or ``yyyy-MM-dd`` text to DATE; anything else is NULL.

    Impossible days (31/02/2024) and text with anything around the date,
    white space included, give NULL.
    """
    t = _col(text)
    return (
        F.when(t.rlike(DAY_FIRST_DATE), F.try_to_date(t, "d/M/yyyy"))
        .when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))
    )


def parse_number_text(text: Column | str) -> Column:
    """Decimal text to DOUBLE with one regex evaluation; may still be infinite.

    Text that is not a plain decimal number gives NULL (the extracted group is
    empty).  An exponent beyond the double range gives an infinity, which
    :func:`finite_or_null` removes.
    """
    return F.regexp_extract(_col(text), DECIMAL_NUMBER, 1).try_cast("double")


def finite_or_null(value: Column | str) -> Column:
    """The value when it is a finite number, else NULL."""
    v = _col(value)
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


def parse_finite_number(text: Column | str) -> Column:
    """Decimal text to DOUBLE; bad, empty or non-finite text is NULL."""
    return finite_or_null(parse_number_text(text))
