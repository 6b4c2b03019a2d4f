"""Whether a series' growth is real: growth without anomalous readings, beside outages and level shifts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.zscore import with_spread, z_exceeds
from tidewatch.operators.changes import series_changepoints
from tidewatch.operators.grid import series_outage_windows
from tidewatch.operators.trend import span_growth
from tidewatch.workspace import stored_profile


def growth_review(readings: DataFrame, days: int = 90, threshold: float = 5, min_hours: int = 24) -> DataFrame:
    """One row per series: growth_pct, clean_growth_pct, outage_hours, shift_count and last_shift_day.

    Growth compares the mean reading of the first and last ``days`` days.  ``clean_growth_pct`` leaves out readings more than
    ``threshold`` deviations from the mean; the spans, means and deviations stay those of all readings.
    Both come from one pass over the readings.
    """
    y = F.col("y")
    profile = stored_profile(with_spread(readings.groupBy("unique_id").agg(
        F.count("*").alias("n"), F.sum(y).alias("s"), F.sum(y * y).alias("q"), F.min("ds").alias("_first"), F.max("ds").alias("_last"),
    )))
    span = F.expr(f"INTERVAL '{int(days)}' DAY")
    early, late = F.col("ds") < F.col("_first") + span, F.col("ds") > F.col("_last") - span
    usual = ~z_exceeds(threshold)
    sums = readings.join(profile, "unique_id").groupBy("unique_id").agg(*[
        column for name, chosen in (("_e", early), ("_l", late), ("_ue", early & usual), ("_ul", late & usual))
        for column in (F.sum(F.when(chosen, y)).alias(f"{name}_sum"), F.count_if(chosen).alias(f"{name}_n"))
    ])
    outages = series_outage_windows(readings, min_hours).groupBy("unique_id").agg(F.sum("missing_hours").alias("outage_hours"))
    shifts = series_changepoints(readings).groupBy("unique_id").agg(F.count("*").alias("shift_count"), F.max("day").alias("last_shift_day"))
    return sums.join(outages, "unique_id", "left").join(shifts, "unique_id", "left").select(
        "unique_id",
        span_growth("_e_sum", "_e_n", "_l_sum", "_l_n").alias("growth_pct"),
        span_growth("_ue_sum", "_ue_n", "_ul_sum", "_ul_n").alias("clean_growth_pct"),
        F.coalesce("outage_hours", F.lit(0)).alias("outage_hours"),
        F.coalesce("shift_count", F.lit(0)).alias("shift_count"),
        "last_shift_day",
    ).orderBy("unique_id")
