"""Level shifts, growth with and without anomalies, and forecasts, against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest

from tests.compare import assert_same_rows, duck_rows
from tidewatch.operators import changes, forecast, review
from tidewatch.plans import jobs
from tidewatch.sources.readings import READINGS_SCHEMA

DAY = dt.date(2024, 2, 20)
INFINITE = Fraction(10**60)


def _readings(spark, series):
    """One reading a day with these totals; None leaves the day out."""
    return spark.createDataFrame([
        (dt.datetime.combine(DAY + dt.timedelta(k), dt.time(3)), Decimal(str(y)), uid)
        for uid, totals in series.items() for k, y in enumerate(totals) if y is not None
    ], READINGS_SCHEMA)


def _changepoints(days: dict[dt.date, Decimal], window=7, threshold=3):
    """(day, level before, level after, score) of one series, with scores as exact squares."""
    every = [min(days) + dt.timedelta(k) for k in range((max(days) - min(days)).days + 1)]
    totals = [Fraction(days.get(day, 0)) for day in every]
    scores = {}
    for k in range(window, len(totals) - window + 1):
        spans = totals[k - window:k], totals[k:k + window]
        before, after = (sum(span) / window for span in spans)
        spread = sum(sum(t * t for t in span) / window - (sum(span) / window) ** 2 for span in spans) / 2
        scores[k] = (after - before) ** 2 / spread if spread else INFINITE * (after != before), before, after
    found = []
    for k, (score, before, after) in scores.items():
        near = [(scores[j][0], -j) for j in range(k - window + 1, k + window) if j in scores]
        if score > threshold**2 and (score, -k) == max(near):
            found.append((every[k], float(before), float(after), None if score == INFINITE else math.sqrt(score)))
    return found


def test_a_level_that_falls_to_zero(spark):
    got = changes.series_changepoints(_readings(spark, {1: [10] * 7 + [0] * 7, 2: [10] * 14, 3: [1] * 13})).collect()
    assert [tuple(r) for r in got] == [(1, DAY + dt.timedelta(7), 10.0, 0.0, None)]


def test_shifts_match_exact_fractions(spark):
    draw = random.Random(5)
    series = {uid: [draw.choice([None, 0, 1, 1.01, 2]) if draw.random() < 0.2 else 5 + 40 * ((k // 17 + uid) % 2) + draw.choice([0, 0.01, 1])
                    for k in range(120)] for uid in range(12)}
    series[50] = [0, 99_999_999.99] * 10 + [0] * 10 + [-99_999_999.99] * 10  # the largest readings there are
    series[51] = ([1] * 8 + [5] * 8) * 3  # equal, infinite scores
    got = changes.series_changepoints(_readings(spark, series)).collect()
    want = []
    for uid, totals in series.items():
        days = {DAY + dt.timedelta(k): Fraction(str(y)) for k, y in enumerate(totals) if y is not None}
        want += [(uid, *row) for row in _changepoints(days)]
    assert len(want) > 30
    assert_same_rows([tuple(r) for r in got], want, ordered=False)


def test_shifts_of_all_series(spark, data_dir):
    _, rows = duck_rows(data_dir, "SELECT unique_id, CAST(ds AS DATE), sum(y) FROM activity_readings GROUP BY 1, 2")
    series = {}
    for uid, day, total in rows:
        series.setdefault(uid, {})[day] = total
    want = [(uid, *row) for uid, days in series.items() for row in _changepoints(days)]
    assert_same_rows([tuple(r) for r in jobs.series_changepoints(spark, data_dir).collect()], want)


def test_growth_without_a_spike(spark):
    # 200 days of 10, then the same with one reading of 5,000 near the end: growth is the spike's alone.
    calm, spiked = [10] * 200, [10] * 195 + [5_000] + [10] * 4
    got = {r["unique_id"]: r for r in review.growth_review(_readings(spark, {1: calm, 2: spiked})).collect()}
    assert (got[1]["growth_pct"], got[1]["clean_growth_pct"]) == (0.0, 0.0)
    assert (got[2]["growth_pct"], got[2]["clean_growth_pct"]) == (round(100 * 4_990 / 900, 2), 0.0)


def test_forecasts_beat_repeating_the_last_week(spark, data_dir):
    first = dt.date(2024, 8, 4)
    got = {}
    for r in jobs.daily_activity_forecast(spark, data_dir).collect():
        got.setdefault(r["unique_id"], {})[r["day"]] = r["forecast"]
    _, rows = duck_rows(data_dir, "SELECT unique_id, CAST(ds AS DATE), sum(y) FROM activity_readings GROUP BY 1, 2")
    totals = {(uid, day): float(total) for uid, day, total in rows}
    assert set(got) == {uid for uid, day in totals if day < first}
    ratios = []
    for uid, expected in got.items():
        assert sorted(expected) == [first + dt.timedelta(k) for k in range(28)] and np.isfinite(list(expected.values())).all()
        actual = np.array([totals.get((uid, first + dt.timedelta(k)), 0.0) for k in range(28)])
        repeated = np.array([totals.get((uid, first + dt.timedelta(k % 7 - 7)), 0.0) for k in range(28)])
        if (repeated != actual).any():
            error = np.array([expected[day] for day in sorted(expected)]) - actual
            ratios.append(math.sqrt((error**2).sum() / ((repeated - actual) ** 2).sum()))
    assert np.median(ratios) <= 0.9


def test_forecasts_know_nothing_later_and_follow_the_week(spark):
    week = [5, 5, 5, 5, 5, 40, 60]
    series = {1: week * 30, 2: [3], 3: [8] * 7 + [None] * 200 + [1]}
    readings = _readings(spark, series)
    first = DAY + dt.timedelta(175)
    got = [tuple(r) for r in forecast.daily_activity_forecast(readings, str(first)).orderBy("unique_id", "day").collect()]
    early = readings.where(f"ds < '{first}'")
    assert got == [tuple(r) for r in forecast.daily_activity_forecast(early, str(first)).orderBy("unique_id", "day").collect()]
    assert [r[2] for r in got[:28]] == pytest.approx(week * 4) and [r[2] for r in got[28:]] == [0.0] * 56
    assert forecast.daily_activity_forecast(readings, str(DAY)).collect() == []
