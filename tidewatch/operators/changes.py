"""Days on which the level of a series' daily total shifts.

For every day, the week before it is compared with the week that starts with it.  All
comparisons are exact: a day's score is the square root of a fraction of whole numbers, and fractions
are compared by their digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.numeric import mean
from tidewatch.operators.rollups import series_daily_totals

_WHOLE = "decimal(38,0)"

#: Digits of a fraction that are taken at once, and how often: two fractions of whole numbers below 10**28 differ within 56.
_DIGITS, _STEPS = 9, 7


def gap_free_days(readings: DataFrame) -> DataFrame:
    """Every calendar day of each series from its first to its last row: unique_id, day, daily_total (0 without rows).

    Each day with rows is followed by the empty days up to the next one, so nothing is joined.
    """
    after = F.lead("day").over(Window.partitionBy("unique_id").orderBy("day"))
    days = series_daily_totals(readings).select("unique_id", "day", "daily_total", F.coalesce(F.date_sub(after, 1), "day").alias("_until"))
    return days.select(
        "unique_id", "daily_total", F.posexplode(F.sequence("day", "_until")).alias("_empty", "day")
    ).select(
        "unique_id", "day", F.when(F.col("_empty") == 0, F.col("daily_total")).otherwise(0).cast("decimal(20,2)").alias("daily_total")
    )


def _digits(numerator: Column, denominator: Column) -> Column:
    """A fraction of whole numbers as an array that compares like the fraction: its whole part, then _DIGITS digits at a time."""

    def whole(value: Column) -> Column:
        return value.cast(_WHOLE)

    def quotient(value: Column) -> Column:
        return whole((value - value % denominator) / denominator)

    def extend(state: Column, _: Column) -> Column:
        shifted = whole(state["rest"] * 10**_DIGITS)
        return F.struct(whole(shifted % denominator).alias("rest"), F.concat(state["digits"], F.array(quotient(shifted))).alias("digits"))

    start = F.struct(whole(numerator % denominator).alias("rest"), F.array(quotient(numerator)).alias("digits"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_STEPS)), start, extend, lambda state: state["digits"])


def series_changepoints(readings: DataFrame, window: int = 7, threshold: int = 3) -> DataFrame:
    """Days on which a series' mean daily total shifts by more than ``threshold`` deviations.

    ``level_before`` is the mean total of the ``window`` days before the day, ``level_after`` that of the
    ``window`` days from it on, and ``score`` their difference by the root of the mean of both spans'
    population variances; NULL stands for an infinite score, when both spans are constant.  Of days less
    than ``window`` apart only the one with the largest score is reported, of equal ones the first.
    Totals are exact up to 100 billion a day.
    """
    # In cents, with s and q the sums of a span's totals and squared totals, and n days in it:
    # score ** 2 = 2 * (s_after - s_before) ** 2 / (n * (q_before + q_after) - s_before ** 2 - s_after ** 2).
    cents = (F.col("daily_total") * 100).cast("decimal(18,0)")
    in_order = Window.partitionBy("unique_id").orderBy("day")
    before, after = in_order.rowsBetween(-window, -1), in_order.rowsBetween(0, window - 1)
    spans = gap_free_days(readings).withColumn("_c", cents).withColumn("_cc", (F.col("_c") * F.col("_c")).cast(_WHOLE)).select(
        "unique_id", "day",
        F.count("*").over(before).alias("_days_before"), F.count("*").over(after).alias("_days_after"),
        F.sum("_c").over(before).cast("decimal(18,0)").alias("_before"), F.sum("_c").over(after).cast("decimal(18,0)").alias("_after"),
        (F.sum("_cc").over(before) + F.sum("_cc").over(after)).cast(_WHOLE).alias("_squares"),
    ).where((F.col("_days_before") == window) & (F.col("_days_after") == window))
    shift = F.col("_after") - F.col("_before")
    spread = F.lit(window) * F.col("_squares") - F.col("_before") * F.col("_before") - F.col("_after") * F.col("_after")
    scored = spans.withColumn("_shift2", (shift * shift).cast(_WHOLE)).withColumn("_spread", spread.cast(_WHOLE))
    shifted = scored.where(F.col("_shift2") * 2 > F.col("_spread") * int(threshold) ** 2)
    # Few days are left here.  The strongest of a neighbourhood has the greatest rank in it.
    number = F.date_diff("day", F.lit("1970-01-01").cast("date"))
    rank = F.struct(
        (F.col("_spread") == 0).alias("infinite"),
        F.when(F.col("_spread") > 0, _digits(F.col("_shift2"), F.col("_spread"))).alias("digits"),
        (-number).alias("earliness"),
    )
    near = Window.partitionBy("unique_id").orderBy("_number").rangeBetween(1 - window, window - 1)
    strongest = shifted.withColumn("_number", number).withColumn("_rank", rank).withColumn("_strongest", F.max("_rank").over(near))
    return strongest.where(F.col("_rank") == F.col("_strongest")).select(
        "unique_id", "day",
        mean(F.col("_before"), F.lit(100 * window)).alias("level_before"),
        mean(F.col("_after"), F.lit(100 * window)).alias("level_after"),
        F.sqrt(F.try_divide(F.col("_shift2").cast("double") * 2, F.col("_spread").cast("double"))).alias("score"),
    ).orderBy("unique_id", "day")
