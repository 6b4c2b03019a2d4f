"""Outage windows on readings built here: gaps of 23 and 24 empty hours, sub-hour and repeated readings."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tidewatch.operators import grid
from tidewatch.sources.readings import READINGS_SCHEMA

T0 = dt.datetime(2024, 3, 1)


def _at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


ROWS = [
    (_at(0), Decimal("1"), 1),
    (_at(24), Decimal("1"), 1),  # 23 empty hours: no outage
    (_at(49), Decimal("0"), 1),  # 24 empty hours: an outage
    (_at(49.5), Decimal("2"), 1),
    (_at(49.5), Decimal("2"), 1),
    (_at(100.25), Decimal("-1"), 1),  # sub-hour reading ends a 50-hour gap
    (_at(5), Decimal("3"), 2),  # a lone reading: no span, no outage
    (_at(0.1), Decimal("1"), 3),
    (_at(0.9), Decimal("1"), 3),
    (_at(1), Decimal("1"), 3),
]


def _brute(min_hours):
    hours = {}
    for ds, _, uid in ROWS:
        hours.setdefault(uid, set()).add(ds.replace(minute=0, second=0, microsecond=0))
    out = []
    for uid, hs in hours.items():
        hs = sorted(hs)
        for a, b in zip(hs, hs[1:]):
            gap = int((b - a).total_seconds() // 3600) - 1
            if gap >= min_hours:
                out.append((uid, a + dt.timedelta(hours=1), b - dt.timedelta(hours=1), gap))
    return sorted(out)


def test_outages_match_a_scan_of_sorted_hours(spark):
    readings = spark.createDataFrame(ROWS, READINGS_SCHEMA)
    got = [tuple(r) for r in grid.series_outage_windows(readings, 24).collect()]
    assert got == _brute(24)
    assert [g[3] for g in got] == [24, 50]
    assert len(grid.series_outage_windows(readings, 1).collect()) == len(_brute(1))


def test_grid_audit_has_more_tasks_for_more_readings(spark, monkeypatch):
    monkeypatch.setattr(grid, "AUDIT_ROWS", 10)
    hours = spark.range(240).selectExpr("timestamp_ntz'2024-01-01' + make_interval(0, 0, 0, 0, id) AS ds", "1.00BD AS y", "id % 2 AS unique_id")
    audit = grid.reading_grid_audit(hours.selectExpr("ds", "cast(y AS decimal(10,2)) AS y", "unique_id"))
    assert ", 25), REPARTITION_BY_NUM" in audit._jdf.queryExecution().toString()
    assert [(r.n_rows, r.missing_hours) for r in audit.collect()] == [(120, 119), (120, 119)]
