"""Per-series moments and exact z-score tests.

For a series with ``n`` readings, ``s = sum(y)`` and ``q = sum(y * y)`` (exact
decimals), the population variance is ``(n*q - s*s) / n^2`` and the z-score of
a reading is ``z = (n*y - s) / sqrt(n*q - s*s)``.  Comparisons such as
``|z| > 5`` are decided exactly as ``(n*y - s)^2 > 25 * (n*q - s*s)`` in
decimal arithmetic, so a reading at exactly five deviations is never flagged
by a rounding accident.

Per row, only doubles are used: the series' mean and deviation are computed
once per series (:func:`with_spread`), and the double z-score decides every
reading that lies clearly beyond or within the threshold.  Its rounding
error is bounded from the operands, and only readings within that bound of
the threshold fall through to the exact decimal test.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.numeric import as_decimal, col


def moments(readings: DataFrame, value: str = "y") -> DataFrame:
    """One row per series: ``n``, ``s`` (sum) and ``q`` (sum of squares), all exact.

    A plain grouped aggregate: partial sums are combined map-side, so a series
    holding a large share of all rows does not overload one task.
    """
    y = F.col(value)
    return with_spread(readings.groupBy("unique_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(y).alias("s"),
        F.sum(y * y).alias("q"),
    ))


def with_spread(stats: DataFrame) -> DataFrame:
    """Add ``v`` (exact ``n*q - s*s``), ``mean_d`` and ``sd_d`` (doubles) to per-series moments.

    Computed once per series, so scoring a reading needs no decimal work.
    """
    v = variance_numerator()
    return stats.withColumn("v", v).select(
        *stats.columns,
        "v",
        F.try_divide(F.col("s").cast("double"), F.col("n").cast("double")).alias("mean_d"),
        F.try_divide(F.sqrt(F.col("v").cast("double")), F.col("n").cast("double")).alias("sd_d"),
    )


def variance_numerator(n: Column | str = "n", s: Column | str = "s", q: Column | str = "q") -> Column:
    """``n*q - s*s``, exact and never negative; 0 for a constant series."""
    return as_decimal(n) * col(q) - col(s) * col(s)


def mean_y(n: Column | str = "n", s: Column | str = "s") -> Column:
    return F.try_divide(col(s).cast("double"), col(n).cast("double"))


def std_y(n: Column | str = "n", s: Column | str = "s", q: Column | str = "q") -> Column:
    """Population standard deviation, exact up to the final square root."""
    return F.try_divide(
        F.sqrt(variance_numerator(n, s, q).cast("double")), col(n).cast("double")
    )


def z_value(value: Column | str = "y", n: Column | str = "n", s: Column | str = "s",
            q: Column | str = "q") -> Column:
    """The double z-score, NULL when the series is constant."""
    deviation = (as_decimal(n) * col(value) - col(s)).cast("double")
    root = F.sqrt(variance_numerator(n, s, q).cast("double"))
    return F.when(root > 0, deviation / root)


def _exact_beyond(value, threshold: float, one_sided: bool) -> Column:
    deviation = as_decimal("n") * col(value) - col("s")
    t2 = F.lit(Decimal(str(threshold)) ** 2)
    beyond = deviation * deviation > t2 * F.col("v")
    return (beyond & (deviation > 0)) if one_sided else beyond


# Bounds on the double z-score's rounding error: a few units of 2^-53 on each
# operand, taken a hundred times over.
_DIFF_ERROR = 1e-14
_SCALE_ERROR = 1e-12


def z_exceeds(threshold: float, value: Column | str = "y", one_sided: bool = False) -> Column:
    """``|z| > threshold`` (or ``z > threshold`` when one-sided), decided exactly.

    Needs the columns of :func:`with_spread`.  False for constant series.
    The double ``(y - mean) / sd`` is off by at most
    ``1e-14 * (|y| + |mean|) / sd + 1e-12 * |z|``; readings within that
    distance of the threshold are decided by the exact decimal comparison.
    """
    y = col(value).cast("double")
    z = (y - F.col("mean_d")) / F.col("sd_d")
    measured = z if one_sided else F.abs(z)
    error = F.lit(_DIFF_ERROR) * (F.abs(y) + F.abs(F.col("mean_d"))) / F.col("sd_d") + F.lit(_SCALE_ERROR) * F.abs(z)
    return (
        F.when(F.col("v") <= 0, F.lit(False))
        .when(measured - F.lit(threshold) > error, F.lit(True))
        .when(F.lit(threshold) - measured > error, F.lit(False))
        .otherwise(_exact_beyond(value, threshold, one_sided))
    )
