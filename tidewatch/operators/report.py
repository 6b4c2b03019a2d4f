"""Combined views: the dashboard's headline figures and a per-series scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.numeric import as_decimal, mean, pct_of, round_double, round_ratio
from tidewatch.functions.zscore import variance_numerator
from tidewatch.operators.anomaly import _anomalies, systemic_spike_series_count
from tidewatch.operators.ranking import by_total, tier


def headline_kpis(readings: DataFrame) -> DataFrame:
    """One row: size, activity, peak, anomaly counts and the largest systemic spike.

    Anomaly figures and the systemic count are scalar subqueries; Spark merges
    scalar subqueries over the same plan, so the anomaly scan runs once.
    """
    summary = _anomalies(readings, 5).agg(
        F.count(F.lit(1)).alias("anomaly_count"),
        F.count_distinct("unique_id").alias("series_with_anomaly"),
    )
    return readings.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("unique_id").alias("total_series"),
        F.sum("y").alias("total_activity"),
        F.max("y").alias("peak_value"),
    ).select(
        "total_rows",
        "total_series",
        "total_activity",
        round_ratio("total_activity", as_decimal("total_rows"), 2).alias("avg_hourly"),
        "peak_value",
        summary.select("anomaly_count").scalar().alias("anomaly_count"),
        summary.select("series_with_anomaly").scalar().alias("series_with_anomaly"),
        systemic_spike_series_count(readings, 3).alias("systemic_spike_series_count"),
    )


def series_scorecard(readings: DataFrame) -> DataFrame:
    """One profile row per series: totals, rank, tier, volatility, active span and rate, anomalies.

    Everything per series comes from a single grouped aggregate; the anomaly
    counts are a second aggregate joined on the series key.
    """
    positive = F.col("y") > 0
    per_series = readings.groupBy("unique_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("y").alias("s"),
        F.sum(F.col("y") * F.col("y")).alias("q"),
        F.count_if(positive).cast("long").alias("_active"),
        F.min(F.when(positive, F.col("ds"))).alias("first_active"),
        F.max(F.when(positive, F.col("ds"))).alias("last_active"),
    )
    anomaly_counts = _anomalies(readings, 5).groupBy("unique_id").agg(
        F.count(F.lit(1)).alias("_anomalies")
    )
    return (
        by_total(per_series.join(anomaly_counts, "unique_id", "left"), "s")
        .select(
            "unique_id",
            F.col("s").alias("total_activity"),
            F.col("_rank").alias("activity_rank"),
            tier(4).alias("performance_quartile"),
            F.col("n").alias("n_hours"),
            mean("s", "n").alias("avg_hourly"),
            F.when(F.col("s") == 0, F.lit(None).cast("double"))
            .otherwise(round_double(F.sqrt(variance_numerator().cast("double")) / F.col("s").cast("double"), 3))
            .alias("coeff_of_variation"),
            "first_active",
            "last_active",
            pct_of(as_decimal("_active"), as_decimal("n")).alias("active_rate_pct"),
            F.coalesce("_anomalies", F.lit(0).cast("long")).alias("anomaly_count"),
        )
        .orderBy("unique_id")
    )
