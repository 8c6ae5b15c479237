"""Loan cost formulas as column expressions.

Rates are in percent a year; a year has 365 days; interest compounds daily.
Interest and totals are doubles, kept in the order of operations of the published
formula so results agree with it to the cent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def compound_interest(principal, rate, days) -> Column:
    """Interest on ``principal`` at ``rate`` percent a year compounded daily for ``days``:
    p * (1 + rate / 100 / 365) ^ days - p."""
    p = _c(principal).cast("double")
    daily = _c(rate) / F.lit(100.0) / F.lit(float(DAYS_PER_YEAR))
    return p * F.pow(F.lit(1.0) + daily, _c(days).cast("double")) - p


def simple_interest(principal, rate, days) -> Column:
    """Interest without compounding: p * rate / 100 * days / 365."""
    p = _c(principal).cast("double")
    return p * _c(rate) / F.lit(100.0) * _c(days).cast("double") / F.lit(float(DAYS_PER_YEAR))
