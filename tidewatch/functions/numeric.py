"""Exact arithmetic helpers for sums, means, ratios and rounding.

Readings are ``decimal(10,2)``, so totals, counts and the moments used for
standard deviations are exact decimals.  Ratios of such values (growth
percentages, shares, means) are rounded half away from zero straight from the
exact rational, not from a double approximation of it, so results do not
depend on the order in which partial sums were combined.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_decimal(c: Column | str) -> Column:
    """An integral column (a count) as an exact decimal."""
    return col(c).cast("decimal(20,0)")


def mean(total: Column | str, count: Column | str) -> Column:
    """``total / count`` as a double, NULL when the count is 0 or NULL.

    The exact decimal total is converted once and divided once, which gives the
    double nearest to the true mean up to one rounding step.
    """
    return F.try_divide(col(total).cast("double"), col(count).cast("double"))


def round_ratio(numerator: Column | str, denominator: Column | str, places: int) -> Column:
    """``numerator / denominator`` rounded half away from zero, as a double.

    Both arguments are exact decimals (cast counts with :func:`as_decimal`).
    NULL when the denominator is 0 or either side is NULL.  The rounding is
    done in exact decimal arithmetic: with ``a = 2|n| * 10^p + |d|`` and
    ``b = 2|d|`` the rounded magnitude is ``floor(a / b)``, taken as
    ``(a - a % b) / b`` so that no inexact division happens before the floor.
    """
    n = col(numerator)
    d = col(denominator)
    scale = F.lit(Decimal(10) ** places)
    a = F.abs(n) * scale * F.lit(Decimal(2)) + F.abs(d)
    b = F.abs(d) * F.lit(Decimal(2))
    magnitude = ((a - a % b) / b).cast("double") / float(10**places)
    negative = (n < 0) != (d < 0)
    signed = F.when(negative & (n != 0), -magnitude).otherwise(magnitude)
    return F.when(d.isNull() | n.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(signed)


def pct_change(new: Column | str, old: Column | str, places: int = 2) -> Column:
    """``100 * (new - old) / old`` from exact decimals, rounded; NULL when old is 0 or NULL."""
    return round_ratio((col(new) - col(old)) * F.lit(Decimal(100)), col(old), places)


def pct_of(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """``100 * part / whole`` from exact decimals, rounded; NULL when whole is 0 or NULL."""
    return round_ratio(col(part) * F.lit(Decimal(100)), col(whole), places)


def round_double(c: Column | str, places: int) -> Column:
    """Half-away-from-zero rounding of a double (used for irrational values such as z-scores)."""
    return F.round(col(c), places)
