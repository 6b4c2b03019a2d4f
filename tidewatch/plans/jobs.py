"""Runnable jobs: each reads the tables in a data folder and returns its result DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the Parquet
tables ``activity_readings``, ``reading_csv_lines`` and ``reading_arrivals``.
Parameters are the documented defaults of each analysis.  Jobs whose work is
to store a table write it under the session's workspace (see
:mod:`tidewatch.workspace`) and return the stored table read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import (
    anomaly, changes, delivery, engagement, forecast, grid, impact, lifecycle, overview, ranking, report, review, rollups,
    seasonality, trend,
)
from tidewatch.plans import export, merge, nightly
from tidewatch.sources import arrivals as arrivals_src
from tidewatch.sources import store
from tidewatch.sources.readings import conform_readings, read_readings, read_table, readings_path
from tidewatch.workspace import job_dir


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_readings(spark, readings_path(data_dir))


# Overview
def dataset_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.dataset_coverage(readings(spark, data_dir))


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.activity_summary(readings(spark, data_dir))


def approx_series_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.approx_series_count(readings(spark, data_dir))


# Trend and growth
def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend.monthly_growth(readings(spark, data_dir))


def weekly_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend.weekly_running_total(readings(spark, data_dir))


def peak_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend.peak_months(readings(spark, data_dir), 5)


def early_late_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend.early_late_growth(readings(spark, data_dir), 90)


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend.year_over_year(readings(spark, data_dir), 2023, 2024)


def hour_over_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend.hour_over_hour(readings(spark, data_dir))


def rolling_daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend.rolling_daily_average(readings(spark, data_dir), 7)


def cumulative_daily_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend.cumulative_daily_total(readings(spark, data_dir))


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend.monthly_activity(readings(spark, data_dir))


def growth_leaders_decliners(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend.growth_leaders_decliners(readings(spark, data_dir), 90, 10)


# Series performance and ranking
def top_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.top_series(readings(spark, data_dir), 20)


def rank_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.rank_series(readings(spark, data_dir))


def series_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.series_quartiles(readings(spark, data_dir), 4)


def top_series_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.top_series_peaks(readings(spark, data_dir), 5)


def reading_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.reading_percentiles(readings(spark, data_dir))


def approx_reading_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.approx_reading_percentiles(readings(spark, data_dir))


def approx_series_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.approx_series_quantiles(readings(spark, data_dir))


def series_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.series_volatility(readings(spark, data_dir), 5)


def active_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.active_span(readings(spark, data_dir))


def activity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.activity_concentration(readings(spark, data_dir), 10)


# Engagement
def active_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.active_rate(readings(spark, data_dir))


def zero_day_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.zero_day_series(readings(spark, data_dir))


# Anomalies
def zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.zscore_anomalies(readings(spark, data_dir), 5)


def simultaneous_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.simultaneous_spikes(readings(spark, data_dir), "2023-11-24 20:00:00", 3)


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.anomaly_summary(readings(spark, data_dir), 5)


def top_anomaly_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.top_anomaly_dates(readings(spark, data_dir), 5, 15)


def systemic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.systemic_spikes(readings(spark, data_dir), 3, 10)


def strongest_spike_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.strongest_spike_instants(readings(spark, data_dir), 3, 10)


def anomaly_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.anomaly_clustering(readings(spark, data_dir), 5)


def anomaly_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.anomaly_persistence(readings(spark, data_dir), 5)


def anomaly_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.anomaly_context(readings(spark, data_dir), 5, 3)


# Seasonality
def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.hour_of_day_profile(readings(spark, data_dir))


def day_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.day_of_week_profile(readings(spark, data_dir))


def seasonal_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.seasonal_contrast(readings(spark, data_dir), (19, 23), (8, 10))


def hourly_all_series_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.hourly_all_series_totals(readings(spark, data_dir))


def series_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.series_hour_profile(readings(spark, data_dir))


def weekly_seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.weekly_seasonal_index(readings(spark, data_dir))


# Grid
def regularize_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid.regularize_hourly(readings(spark, data_dir))


def regularize_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid.regularize_daily(readings(spark, data_dir))


def grid_active_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid.grid_active_rate(readings(spark, data_dir))


def grid_zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid.grid_zscore_anomalies(readings(spark, data_dir), 5)


def reading_grid_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid.reading_grid_audit(readings(spark, data_dir))


def series_outage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid.series_outage_windows(readings(spark, data_dir), 24)


def series_time_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid.series_time_slice(readings(spark, data_dir), 7001, "2024-01-01 00:00:00", "2024-02-01 00:00:00")


# Changes, launches and outlook
def series_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.series_changepoints(readings(spark, data_dir), 7, 3)


def growth_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return review.growth_review(readings(spark, data_dir), 90, 5)


def activity_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.activity_bridge(readings(spark, data_dir))


def launch_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.launch_cohorts(readings(spark, data_dir))


def daily_activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.daily_activity_forecast(readings(spark, data_dir), "2024-08-04", 28)


def event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity of each series around a systemic spike, read from the months it touches in the readings stored by month."""
    base = _merge_dir(spark, "event_impact", data_dir)
    stored = store.read_by_month(spark, _stored_readings(spark, data_dir, base))
    return impact.event_impact(stored, "2023-11-24 20:00:00", 7, 3)


# Combined views
def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.headline_kpis(readings(spark, data_dir))


def series_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.series_scorecard(readings(spark, data_dir))


# Stored rollups and layouts
def series_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    path = os.path.join(job_dir(spark, "series_daily_totals", data_dir), "rollup")
    return store.store_rollup(rollups.series_daily_totals(readings(spark, data_dir)), path)


def series_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    path = os.path.join(job_dir(spark, "series_monthly_totals", data_dir), "rollup")
    return store.store_rollup(rollups.series_monthly_totals(readings(spark, data_dir)), path)


def series_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    path = os.path.join(job_dir(spark, "series_statistics", data_dir), "profile")
    return store.store_rollup(rollups.series_statistics(readings(spark, data_dir)), path)


def store_readings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    path = os.path.join(job_dir(spark, "store_readings_by_month", data_dir), "readings")
    return store.store_readings_by_month(readings(spark, data_dir), path)


def store_readings_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    base = job_dir(spark, "store_readings_by_series", data_dir)
    table = "readings_by_series_" + os.path.basename(base)
    return store.store_readings_by_series(readings(spark, data_dir), os.path.join(base, "readings"), table)


def conformed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table ``events`` as readings of its users; rows that aren't any are written to a quarantine table."""
    fitting, rejected = conform_readings(read_table(spark, data_dir, "events"), "user_id", "ts", "value")
    store.write_table(rejected, os.path.join(job_dir(spark, "conformed_events", data_dir), "quarantine"))
    return fitting


# Delivered readings
def _arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(arrivals_src.ARRIVALS_SCHEMA).parquet(readings_path(data_dir, "reading_arrivals"))


def validate_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform deliveries; rejected ones are also written to a quarantine table with their status."""
    validated = arrivals_src.validate_arrivals(_arrivals(spark, data_dir))
    quarantine = os.path.join(job_dir(spark, "validate_arrivals", data_dir), "quarantine")
    store.write_table(validated.where(F.col("status") != arrivals_src.OK), quarantine)
    return validated


def arrival_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery day: accepted readings, late ones (a day or more after their time) and the longest delay."""
    return delivery.arrival_lateness_report(_arrivals(spark, data_dir))


def _merge_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The job's folder for the readings as they are now; changed readings are stored afresh."""
    return os.path.join(job_dir(spark, job, data_dir), merge.source_version(spark, readings_path(data_dir)))


def _stored_readings(spark: SparkSession, data_dir: str, base: str) -> str:
    table = os.path.join(base, "readings")
    if not merge.path_exists(spark, os.path.join(table, "_SUCCESS")):
        store.store_readings_by_month(readings(spark, data_dir), table)
    return table


def upsert_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge accepted deliveries into the stored readings (by month) and return the merged table."""
    base = _merge_dir(spark, "upsert_arrivals", data_dir)
    table = _stored_readings(spark, data_dir, base)
    accepted = arrivals_src.valid_arrivals(_arrivals(spark, data_dir))
    merge.upsert_by_month(spark, table, accepted, os.path.join(base, "staging"))
    return store.read_by_month(spark, table).select("ds", "y", "unique_id")


def incremental_rollup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge deliveries, then rewrite only the touched series-days of the stored daily rollup."""
    base = _merge_dir(spark, "incremental_rollup_refresh", data_dir)
    table = _stored_readings(spark, data_dir, base)
    rollup, staging = os.path.join(base, "daily"), os.path.join(base, "staging")
    if not merge.path_exists(spark, os.path.join(rollup, "_SUCCESS")):
        stored = merge.readings_by_month(spark, table, staging).read()
        merge.store_daily_rollup(stored.drop("month"), rollup)
    accepted = arrivals_src.valid_arrivals(_arrivals(spark, data_dir))
    winners = merge.upsert_by_month(spark, table, accepted, staging)
    merge.refresh_daily_rollup(spark, rollup, table, winners, staging)
    return spark.read.schema(merge.DAILY_SCHEMA).parquet(rollup).select("unique_id", "day", "daily_total", "n_rows")


def nightly_feed_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deliveries, bring all stored rollups up to date and report the monthly figures that changed."""
    return nightly.refresh(
        spark, readings(spark, data_dir), _arrivals(spark, data_dir), _merge_dir(spark, "nightly_feed_refresh", data_dir)
    )


# Reports
def export_results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the standard analyses as CSV folders; return each one's name and row count."""
    out = os.path.join(job_dir(spark, "export_results_csv", data_dir), "export")
    return export.export_results_csv(readings(spark, data_dir), out)


def dashboard_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard document, write it as one JSON file and return it."""
    payload = export.dashboard_payload(readings(spark, data_dir))
    folder = os.path.join(job_dir(spark, "dashboard_payload", data_dir), "dashboard")
    export.write_payload(payload, folder)
    return spark.read.text(folder).withColumnRenamed("value", "payload")
