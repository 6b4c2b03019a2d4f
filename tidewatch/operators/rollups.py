"""Rollups shared by several analyses: per-series totals, daily and monthly totals, statistics.

Each is a grouped aggregate with exact decimal sums.  The aggregate always runs
before any window or join that uses it, so windows see one row per series-day
or series-month rather than one row per reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions import calendar as cal
from tidewatch.functions.numeric import mean
from tidewatch.functions.zscore import std_y


def series_totals(readings: DataFrame) -> DataFrame:
    """One row per series: ``total_activity`` (exact sum) and ``n_hours`` (row count)."""
    return readings.groupBy("unique_id").agg(
        F.sum("y").alias("total_activity"),
        F.count(F.lit(1)).alias("n_hours"),
    )


def series_daily_totals(readings: DataFrame) -> DataFrame:
    """One row per series and written date having rows: ``daily_total`` and ``n_rows``."""
    return (
        readings.groupBy("unique_id", cal.day("ds").alias("day"))
        .agg(F.sum("y").alias("daily_total"), F.count(F.lit(1)).alias("n_rows"))
    )


def series_monthly_totals(readings: DataFrame) -> DataFrame:
    """One row per series and ``yyyy-MM`` month having rows, with total, count and mean."""
    return (
        readings.groupBy("unique_id", cal.month_start("ds").alias("_m"))
        .agg(F.sum("y").alias("monthly_total"), F.count(F.lit(1)).alias("n_rows"))
        .select("unique_id", cal.month_text("_m").alias("month"), "monthly_total", "n_rows")
        .withColumn("avg_y", mean("monthly_total", "n_rows"))
    )


def series_statistics(readings: DataFrame) -> DataFrame:
    """One statistics profile per series over all its rows.

    ``n_rows``, exact ``total_activity``, ``mean_y``, population ``std_y``
    (exact before the square root), ``min_y``/``max_y`` and the first and last
    reading time.
    """
    y = F.col("y")
    return (
        readings.groupBy("unique_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(y).alias("total_activity"),
            F.sum(y * y).alias("_q"),
            F.min(y).alias("min_y"),
            F.max(y).alias("max_y"),
            F.min("ds").alias("first_ds"),
            F.max("ds").alias("last_ds"),
        )
        .select(
            "unique_id",
            "n_rows",
            "total_activity",
            mean("total_activity", "n_rows").alias("mean_y"),
            std_y("n_rows", "total_activity", "_q").alias("std_y"),
            "min_y",
            "max_y",
            "first_ds",
            "last_ds",
        )
    )


# DuckDB statements stating what the rollups above hold (tests compare against them).
SERIES_DAILY_TOTALS_SQL = """
SELECT unique_id, CAST(ds AS DATE) AS day, sum(y) AS daily_total, count(*) AS n_rows
FROM activity_readings GROUP BY 1, 2
"""

SERIES_MONTHLY_TOTALS_SQL = """
SELECT unique_id, strftime(ds, '%Y-%m') AS month, sum(y) AS monthly_total, count(*) AS n_rows,
       sum(y)::DOUBLE / count(*) AS avg_y
FROM activity_readings GROUP BY 1, 2
"""

SERIES_STATISTICS_SQL = """
WITH m AS (
  SELECT unique_id, count(*) AS n_rows, sum(y) AS total_activity, sum(CAST(y * 100 AS HUGEINT)) AS s,
         sum(CAST(y * 100 AS HUGEINT) * CAST(y * 100 AS HUGEINT)) AS q, min(y) AS min_y, max(y) AS max_y,
         min(ds) AS first_ds, max(ds) AS last_ds
  FROM activity_readings GROUP BY 1)
SELECT unique_id, n_rows, total_activity, s::DOUBLE / 100 / n_rows AS mean_y,
       sqrt((n_rows * q - s * s)::DOUBLE) / n_rows / 100 AS std_y, min_y, max_y, first_ds, last_ds
FROM m
"""
