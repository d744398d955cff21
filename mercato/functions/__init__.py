"""Column expressions shared by the reports."""

from mercato.functions.columns import (
    band,
    basket,
    dec,
    growth_pct,
    pct_of,
    round_double,
    trim_spaces,
)

__all__ = ["band", "basket", "dec", "growth_pct", "pct_of", "round_double", "trim_spaces"]
