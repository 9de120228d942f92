"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from panelcast.functions.parsing import parse_day_first_date, parse_finite_number
from panelcast.functions.numeric import round_half_away, round_half_even, safe_pct

__all__ = [
    "parse_day_first_date",
    "parse_finite_number",
    "round_half_away",
    "round_half_even",
    "safe_pct",
]
