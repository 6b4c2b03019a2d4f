"""Daily forecasts for every series, each with the simple model that would have served it best lately.

A model repeats the average week of the last few weeks, with more or less of its
weekday pattern.  For each series the models are tried on recent weeks that they
haven't seen, and their forecasts are averaged with weights that fall with their squared errors there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions import calendar as cal
from tidewatch.operators.rollups import series_daily_totals

#: Weeks that a model averages, and the share of the weekday pattern that it keeps.
MODELS = [(weeks, share) for weeks in (2, 4, 8, 13) for share in (0.0, 0.5, 1.0)]

#: Weeks back at which trials start; each trial covers TRIAL_WEEKS weeks.
TRIALS, TRIAL_WEEKS = (4, 8), 4

#: Weeks of history that are looked at.
HISTORY_WEEKS = max(TRIALS) + max(weeks for weeks, _ in MODELS)


def average_weeks(weeks: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Each model's week for each series: (model, series, day of the week).

    ``weeks`` holds daily totals by series, week (latest first) and day; ``known`` is each series' number of weeks since its first reading.
    """
    found = []
    for length, share in MODELS:
        days = weeks[:, :length].sum(axis=1) / np.clip(known, 1, length)[:, None]
        level = days.mean(axis=1, keepdims=True)
        found.append(level + share * (days - level))
    return np.stack(found)


def next_week(weeks: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The expected week for each series, from its models weighted by how they did in the trials."""
    errors = np.zeros((len(MODELS), len(weeks)))
    for start in TRIALS:
        tried = average_weeks(weeks[:, start:], known - start)
        actual = weeks[:, start - TRIAL_WEEKS:start]
        # A series that had not begun by then has nothing to be tried on.
        errors += ((tried[:, :, None] - actual) ** 2).mean(axis=(2, 3)) * (known > start)
    best = errors.min(axis=0)
    weights = np.where(best > 0, (np.maximum(best, 1e-300) / np.maximum(errors, 1e-300)) ** 4, errors == 0)
    return (weights[:, :, None] * average_weeks(weeks, known)).sum(axis=0) / weights.sum(axis=0)[:, None]


def daily_activity_forecast(readings: DataFrame, first_day: str = "2024-08-04", days: int = 28) -> DataFrame:
    """The expected total of each series on each of ``days`` days from ``first_day`` on: unique_id, day, forecast.

    Only readings before ``first_day`` are read.  Every series that has any gets a forecast; one without readings in the
    last HISTORY_WEEKS weeks is expected to stay silent.  Each series' recent days become one row, so
    a task handles many series at once and none holds a whole series' readings.
    """
    start = F.lit(first_day).cast("date")
    totals = series_daily_totals(readings.where(F.col("ds") < cal.ntz(f"{first_day} 00:00:00")))
    age = F.date_diff(start, "day")  # 1 for the day before
    recent = age <= 7 * HISTORY_WEEKS
    series = totals.groupBy("unique_id").agg(
        F.ceil(F.max(age) / 7).cast("int").alias("known"),
        F.collect_list(F.when(recent, F.struct(age.alias("age"), F.col("daily_total").cast("double").alias("total")))).alias("recent"),
    )

    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            history = np.zeros((len(batch), 7 * HISTORY_WEEKS))
            for row, recent_days in enumerate(batch["recent"]):
                for day in recent_days:
                    history[row, -day["age"]] = day["total"]
            weeks = history.reshape(len(batch), HISTORY_WEEKS, 7)[:, ::-1]
            yield pd.DataFrame({"unique_id": batch["unique_id"], "week": list(next_week(weeks, batch["known"].to_numpy()))})

    expected = series.mapInPandas(expect, "unique_id long, week array<double>")
    return expected.select("unique_id", "week", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead")).select(
        "unique_id", F.date_add(start, F.col("ahead")).alias("day"), F.get("week", F.col("ahead") % 7).alias("forecast")
    )
