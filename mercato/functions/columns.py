"""Column expressions used across the reports.

Money and rates stay decimal until the last step, so that rounding is exact and
half-up (Spark's ``round`` rounds half-up on decimals); results are cast to double last.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precision used to hold counts while dividing, so count ratios stay exact decimals.
_COUNT_DEC = "decimal(20,0)"


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing space characters only (tabs and case stay)."""
    return F.trim(F.col(c) if isinstance(c, str) else c)


def dec(c: str | Column, precision: int = 20, scale: int = 0) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast(f"decimal({precision},{scale})")


def round_double(c: Column, scale: int = 2) -> Column:
    """Round half-up to ``scale`` places, then cast to double."""
    return F.round(c, scale).cast("double")


def mean_dec(c: str | Column) -> Column:
    """Exact mean of a decimal or integer column, as a decimal with ample scale.

    ``avg`` of a decimal keeps only four more decimal places than its input, and
    rounding that again could round a mean such as x.xx4999996 up. Dividing the exact
    sum by the count keeps 12 or more places, so a later half-up rounding is exact.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(col), F.count(col).cast(_COUNT_DEC))


def round_mean(c: str | Column, scale: int = 2) -> Column:
    """Mean rounded half-up to ``scale`` places, as double."""
    return round_double(mean_dec(c), scale)


def basket(amount: str | Column = "amount") -> Column:
    """Mean amount rounded half-up to cents, as double."""
    return round_mean(amount, 2)


def round_quotient(numer: Column, denom: Column, scale: int = 2) -> Column:
    """``numer / denom`` of decimals or integers, rounded half-up to ``scale`` places, as double; NULL when ``denom`` is 0.

    The quotient is rounded once, from its exact value, however many places it has.
    """
    unit = 10 ** scale
    doubled = F.abs(numer) * F.lit(Decimal(2 * unit)) + F.abs(denom)
    whole = F.when(denom != 0, F.call_function("div", doubled, F.abs(denom) * F.lit(Decimal(2))))
    return F.when((numer < 0) == (denom < 0), whole).otherwise(-whole).cast("double") / F.lit(float(unit))


def grade_mean(c: str, cuts: Sequence[tuple[Decimal, str]], otherwise: str) -> Column:
    """:func:`grade` of the exact mean of column ``c``, as an aggregate: its sum is compared with thresholds times its count."""
    expr = None
    for threshold, label in cuts:
        test = F.sum(c) > F.lit(threshold) * F.count(c).cast(_COUNT_DEC)
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


def pct_of(numer: Column, denom: Column, scale: int = 2, exact_counts: bool = False) -> Column:
    """round(100 * numer / denom, scale) as double; NULL when ``denom`` is 0 or NULL.

    With ``exact_counts`` the operands are integer counts and are divided as decimals.
    """
    if exact_counts:
        numer = numer.cast(_COUNT_DEC)
        denom = denom.cast(_COUNT_DEC)
    return round_double(F.try_divide(numer * F.lit(100), denom), scale)


def growth_pct(current: Column, previous: Column, scale: int = 2) -> Column:
    """round(100 * (current - previous) / previous, scale); NULL when previous is NULL or 0."""
    return round_double(F.try_divide((current - previous) * F.lit(100), previous), scale)


def band(value: Column, cuts: Sequence[tuple[object, str]], otherwise: str,
         strict: bool = True) -> Column:
    """Label ``value`` by the first threshold it falls under.

    ``cuts`` lists ``(threshold, label)`` in increasing order; a value ``< threshold``
    (or ``<=`` when ``strict`` is False) takes the label. NULL falls to ``otherwise``.
    """
    expr = None
    for threshold, label in cuts:
        test = value < F.lit(threshold) if strict else value <= F.lit(threshold)
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


def grade(value: Column, cuts: Sequence[tuple[object, str]], otherwise: str,
          inclusive: bool = False) -> Column:
    """Label ``value`` by the first threshold it exceeds, checked from the top down.

    ``cuts`` lists ``(threshold, label)`` in decreasing order; ``value > threshold``
    (``>=`` when ``inclusive``) takes the label. NULL falls to ``otherwise``.
    """
    expr = None
    for threshold, label in cuts:
        test = value >= F.lit(threshold) if inclusive else value > F.lit(threshold)
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


def month_name(d: str | Column) -> Column:
    """Full English month name of a date, e.g. 'January'."""
    col = F.col(d) if isinstance(d, str) else d
    return F.date_format(col, "MMMM")
