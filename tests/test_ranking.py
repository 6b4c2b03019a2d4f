"""Ranks and tiers of series by total, where ties and ranges of the order matter."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from tidewatch.operators.report import series_scorecard
from tidewatch.sources.readings import READINGS_SCHEMA


def _readings(spark, totals):
    rows = [(dt.datetime(2024, 1, 1), Decimal(y), uid) for uid, y in totals.items()]
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def test_ranks_hold_across_ranges(spark):
    totals = {uid: (uid * 7) % 5 if uid % 3 else 2 for uid in range(1, 203)}
    readings = _readings(spark, totals)
    got = {r.unique_id: (r.activity_rank, r.performance_quartile) for r in series_scorecard(readings).collect()}
    order = sorted(totals, key=lambda uid: (-totals[uid], uid))
    tiers = [1] * 51 + [2] * 51 + [3] * 50 + [4] * 50
    assert got == {uid: (1 + sum(v > totals[uid] for v in totals.values()), tiers[at]) for at, uid in enumerate(order)}
