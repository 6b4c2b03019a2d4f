"""Delivery streams and the export-folder watcher, run in two waves with a restart in between.

The feed and the history are small rows built here (redelivered copies, a
correction, a late reading, a NULL value, a sub-hour time); each stream's
final table is compared with the same rules applied in plain Python.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import defaultdict
from decimal import Decimal

import pytest

from tidewatch.sources.arrivals import ARRIVALS_SCHEMA
from tidewatch.sources.readings import READINGS_SCHEMA
from tidewatch.streaming import arrivals as streams

T0 = dt.datetime(2024, 8, 1, 0, 0, 0)


def _t(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


WAVE_1 = [
    (1, 1, _t(1), 10, _t(0), 8.0),
    (2, 1, _t(1), 10, _t(1), 1.5),
    (3, 1, _t(1), 11, _t(0), None),
    (4, 2, _t(2), 12, _t(0.25), 2.0),
]
WAVE_2 = [
    (4, 2, _t(2), 12, _t(0.25), 2.0),  # redelivered after the restart
    (5, 3, _t(3), 10, _t(0), 9.0),  # correction of (10, t0)
    (6, 3, _t(3), 12, _t(0.75), 40.0),
    (7, 3, _t(3), 10, _t(-24 * 20), 30.0),  # late by 20 days
    (8, 4, _t(4), 99, _t(0), 500.0),  # series without history
]

# History: series 10 is flat with one bump, series 12 alternates, series 11 is constant.
HISTORY = (
    [(_t(-100 - h), Decimal("1.00"), 10) for h in range(20)]
    + [(_t(-200), Decimal("2.00"), 10)]
    + [(_t(-100 - h), Decimal(str(h % 3)), 12) for h in range(30)]
    + [(_t(-100 - h), Decimal("5.00"), 11) for h in range(5)]
)


def _accepted(rows):
    seen = {}
    for aid, _, at, uid, ds, y in rows:
        if y is not None and not math.isnan(y):
            seen[aid] = (aid, at, uid, ds, Decimal(repr(y)).quantize(Decimal("0.01")))
    return seen


def _z_alerts(accepted):
    by_series = defaultdict(list)
    for ds, y, uid in HISTORY:
        by_series[uid].append(float(y))
    out = {}
    for aid, _, uid, ds, y in accepted.values():
        vals = by_series.get(uid)
        if not vals:
            continue
        mean = sum(vals) / len(vals)
        std = math.sqrt(sum((v - mean) ** 2 for v in vals) / len(vals))
        if std > 0 and (float(y) - mean) / std > 3:
            out[aid] = (uid, ds, y, (float(y) - mean) / std)
    return out


@pytest.fixture()
def landed(spark):
    """A landing folder and a function that lands one wave of the feed as new files."""
    folder = tempfile.mkdtemp(prefix="landing-")

    def land(rows):
        spark.createDataFrame(rows, ARRIVALS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)

    return folder, land


def test_ingest_keeps_each_arrival_once_across_restart(spark, landed):
    folder, land = landed
    root = tempfile.mkdtemp(prefix="ingest-")
    land(WAVE_1)
    streams.ingest_arrivals(spark, folder, root)
    land(WAVE_2)
    got = streams.ingest_arrivals(spark, folder, root)
    rows = sorted(tuple(r) for r in got.collect())
    assert rows == sorted(_accepted(WAVE_1 + WAVE_2).values())
    quarantined = spark.read.parquet(os.path.join(root, "quarantine")).select("arrival_id", "status").collect()
    assert [tuple(r) for r in quarantined] == [(3, "null_y")]


def test_hourly_totals_count_winners_only(spark, landed):
    folder, land = landed
    root = tempfile.mkdtemp(prefix="hourly-")
    land(WAVE_1)
    streams.stream_hourly_totals(spark, folder, root)
    land(WAVE_2)
    got = sorted(tuple(r) for r in streams.stream_hourly_totals(spark, folder, root).collect())
    winners = {}
    for aid, at, uid, ds, y in _accepted(WAVE_1 + WAVE_2).values():
        if (uid, ds) not in winners or (at, aid) > winners[(uid, ds)][0]:
            winners[(uid, ds)] = ((at, aid), y)
    hourly = defaultdict(lambda: [Decimal("0.00"), 0])
    for (uid, ds), (_, y) in winners.items():
        key = (uid, ds.replace(minute=0, second=0, microsecond=0))
        hourly[key][0] += y
        hourly[key][1] += 1
    assert got == sorted((k[0], k[1], v[0], v[1]) for k, v in hourly.items())


def test_alerts_and_spike_watch_match_history_statistics(spark, landed):
    folder, land = landed
    history = spark.createDataFrame(HISTORY, READINGS_SCHEMA)
    alert_root, watch_root = tempfile.mkdtemp(prefix="alerts-"), tempfile.mkdtemp(prefix="watch-")
    land(WAVE_1)
    streams.stream_alerts(spark, folder, alert_root, history, 3)
    streams.stream_spike_watch(spark, folder, watch_root, history, 3)
    land(WAVE_2)
    alerts = streams.stream_alerts(spark, folder, alert_root, history, 3).collect()
    hours = streams.stream_spike_watch(spark, folder, watch_root, history, 3).collect()

    want = _z_alerts(_accepted(WAVE_1 + WAVE_2))
    assert sorted(r.arrival_id for r in alerts) == sorted(want)
    for r in alerts:
        assert r.z_score == pytest.approx(round(want[r.arrival_id][3], 2), abs=1e-9)

    per_hour = defaultdict(dict)
    for uid, ds, _, z in want.values():
        hour = ds.replace(minute=0, second=0, microsecond=0)
        per_hour[hour][uid] = max(z, per_hour[hour].get(uid, z))
    n_series = len({uid for _, _, uid in HISTORY})
    got = {r.hour: (r.series_alerting, r.share_pct, r.max_z) for r in hours}
    assert set(got) == set(per_hour)
    for hour, zs in per_hour.items():
        count, share, max_z = got[hour]
        assert count == len(zs)
        assert share == pytest.approx(round(100 * len(zs) / n_series, 2))
        assert max_z == pytest.approx(round(max(zs.values()), 2))
