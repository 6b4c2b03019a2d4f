"""Exporting analysis results: CSV folders for review and the dashboard's JSON document.

The standard analyses are the report that goes out with every refresh.  Each
is written by executors as its own CSV folder; the dashboard document is
assembled on the cluster from small, bounded results (a few dozen rows each)
and written as one JSON file.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import anomaly, engagement, overview, ranking, report, seasonality, trend

# The standard analyses with their report parameters, in report order.
STANDARD_ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "dataset_coverage": overview.dataset_coverage,
    "activity_summary": overview.activity_summary,
    "monthly_growth": trend.monthly_growth,
    "weekly_running_total": trend.weekly_running_total,
    "peak_months": partial(trend.peak_months, n=5),
    "early_late_growth": partial(trend.early_late_growth, days=90),
    "year_over_year": partial(trend.year_over_year, base_year=2023, compare_year=2024),
    "hour_over_hour": trend.hour_over_hour,
    "rolling_daily_average": partial(trend.rolling_daily_average, days=7),
    "cumulative_daily_total": trend.cumulative_daily_total,
    "top_series": partial(ranking.top_series, n=20),
    "rank_series": ranking.rank_series,
    "series_quartiles": partial(ranking.series_quartiles, tiles=4),
    "top_series_peaks": partial(ranking.top_series_peaks, n=5),
    "reading_percentiles": ranking.reading_percentiles,
    "series_volatility": partial(ranking.series_volatility, min_mean=5),
    "active_span": ranking.active_span,
    "active_rate": engagement.active_rate,
    "zero_day_series": engagement.zero_day_series,
    "zscore_anomalies": partial(anomaly.zscore_anomalies, threshold=5),
    "simultaneous_spikes": partial(anomaly.simultaneous_spikes, at="2023-11-24 20:00:00", threshold=3),
    "hour_of_day_profile": seasonality.hour_of_day_profile,
    "day_of_week_profile": seasonality.day_of_week_profile,
}

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"
CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "nullValue": "",
}
JSON_OPTIONS = {
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "ignoreNullFields": "false",
}


# How many exports run at a time.
EXPORTS_AT_A_TIME = 4


def run_together(spark: SparkSession, steps: list[Callable[[], Any]]) -> list[Any]:
    """Run steps that don't need each other's results, a few at a time; return their results in order."""
    # Wrapped one by one: each step needs its own copy of the session's local properties.
    own = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(EXPORTS_AT_A_TIME) as pool:
        return list(pool.map(lambda step: step(), own))


def write_csv(result: DataFrame, folder: str) -> None:
    """Write one result as a CSV folder with a header, replacing an earlier export."""
    result.write.mode("overwrite").options(**CSV_OPTIONS).csv(folder)


def read_csv(spark, folder: str, schema) -> DataFrame:
    """Read an exported result back with its own schema."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(folder)


def export_results_csv(readings: DataFrame, out_dir: str,
                       analyses: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> DataFrame:
    """Write every standard analysis of ``readings`` to ``out_dir/<name>``; return names and row counts.

    Each row count is observed while the rows are written (an ``Observation``
    on the written DataFrame), so counting costs no second pass over a
    result, however large.  Several analyses run at a time, so that the
    last tasks of one don't leave the cluster idle.
    """
    spark = readings.sparkSession

    def export(name: str, analysis: Callable[[DataFrame], DataFrame]) -> tuple[str, int]:
        written = Observation(name)
        write_csv(analysis(readings).observe(written, F.count(F.lit(1)).alias("rows")), os.path.join(out_dir, name))
        return name, written.get["rows"]

    counts = run_together(spark, [partial(export, *item) for item in (analyses or STANDARD_ANALYSES).items()])
    return spark.createDataFrame(counts, "result_name string, row_count bigint")


def _ordered_records(result: DataFrame, drop: tuple[str, ...] = ()) -> Column:
    """A scalar subquery: the rows of a small sorted result as an array of structs, in row order.

    After a sort, ``monotonically_increasing_id`` grows with the sort order
    (partition index first, then position), so sorting the collected pairs by
    it restores the result's order.
    """
    cols = [c for c in result.columns if c not in drop]
    pairs = result.select(F.monotonically_increasing_id().alias("i"), F.struct(*cols).alias("r"))
    ordered = pairs.agg(F.array_sort(F.collect_list(F.struct("i", "r"))).alias("p"))
    return ordered.select(F.transform("p", lambda x: x["r"]).alias("rows")).scalar()


def dashboard_payload(readings: DataFrame) -> DataFrame:
    """One row with ``payload``: the dashboard's headline figures and seven lists as one JSON object.

    Every list is a bounded report (months of data, 24 hours, 7 days, top-n
    lists), so gathering each into one value is safe at any data size.
    """
    growth = trend.growth_leaders_decliners(readings, 90, 10)
    lists = {
        "monthly": _ordered_records(trend.monthly_activity(readings)),
        "top_series": _ordered_records(ranking.top_series(readings, 20)),
        "hour": _ordered_records(seasonality.hour_of_day_profile(readings)),
        "dow": _ordered_records(seasonality.day_of_week_profile(readings)),
        "growth_top": _ordered_records(growth.where(F.col("side") == "top"), drop=("side",)),
        "growth_bottom": _ordered_records(growth.where(F.col("side") == "bottom"), drop=("side",)),
        "anomaly_dates": _ordered_records(anomaly.top_anomaly_dates(readings, 5, 15)),
    }
    kpis = report.headline_kpis(readings)
    document = F.struct(
        F.struct(*kpis.columns).alias("overall"),
        *[value.alias(key) for key, value in lists.items()],
    )
    return kpis.select(F.to_json(document, JSON_OPTIONS).alias("payload"))


def write_payload(payload: DataFrame, folder: str) -> None:
    """Write the one-row payload as a single JSON text file, replacing an earlier one."""
    payload.coalesce(1).write.mode("overwrite").text(folder)
