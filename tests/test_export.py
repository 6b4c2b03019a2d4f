"""CSV export round trip and the dashboard document, on small readings built here.

The readings include repeated rows, a repeated key with another value, a
negative correction, zeros and a sub-hour time, so exported results carry
NULLs, timestamps, dates, decimals and text.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import threading
from decimal import Decimal

import pytest
from tidewatch.plans import export
from tidewatch.sources.readings import READINGS_SCHEMA

T0 = dt.datetime(2023, 12, 30, 18, 0, 0)


def _readings(spark):
    rows = []
    for uid, scale in ((1, 3), (2, 1), (3, 0)):
        for h in range(0, 24 * 70, 5):
            rows.append((T0 + dt.timedelta(hours=h), Decimal(str((h % 7) * scale)), uid))
    rows += [
        (T0, Decimal("500.00"), 2),
        (T0, Decimal("500.00"), 2),
        (T0, Decimal("-4.25"), 2),
        (T0 + dt.timedelta(minutes=17), Decimal("0.01"), 1),
    ]
    return spark.createDataFrame(rows, READINGS_SCHEMA)


SUBSET = ("dataset_coverage", "monthly_growth", "cumulative_daily_total", "zscore_anomalies", "day_of_week_profile")


def test_export_round_trip(spark):
    readings = _readings(spark)
    out = tempfile.mkdtemp(prefix="export-")
    analyses = {name: export.STANDARD_ANALYSES[name] for name in SUBSET}
    counts = {r.result_name: r.row_count for r in export.export_results_csv(readings, out, analyses).collect()}
    assert set(counts) == set(SUBSET)
    for name, analysis in analyses.items():
        result = analysis(readings)
        want = sorted(tuple(r) for r in result.collect())
        back = sorted(tuple(r) for r in export.read_csv(spark, os.path.join(out, name), result.schema).collect())
        assert back == want, name
        assert counts[name] == len(want)
        with open(next(p for p in sorted(_parts(out, name)) if os.path.getsize(p) > 0)) as f:
            assert f.readline().rstrip("\n") == ",".join(result.columns)
    assert any(r[4] is None for r in analyses["monthly_growth"](readings).collect())


def test_exports_do_not_wait_for_each_other(spark, tmp_path):
    both_started = threading.Barrier(2, timeout=30)

    def analysis(rows):
        def run(readings):
            both_started.wait()
            return readings.limit(rows)
        return run

    counts = export.export_results_csv(_readings(spark), str(tmp_path), {"three": analysis(3), "five": analysis(5)})
    assert [tuple(r) for r in counts.collect()] == [("three", 3), ("five", 5)]


def _parts(out, name):
    folder = os.path.join(out, name)
    return [os.path.join(folder, f) for f in os.listdir(folder) if f.startswith("part-")]


def _plain(row):
    out = {}
    for k, v in row.asDict().items():
        if isinstance(v, Decimal):
            v = float(v)
        elif isinstance(v, dt.datetime):
            v = v.strftime("%Y-%m-%d %H:%M:%S")
        elif isinstance(v, dt.date):
            v = v.strftime("%Y-%m-%d")
        out[k] = v
    return out


def _same(a, b):
    assert set(a) == set(b)
    for k in a:
        if isinstance(a[k], float) or isinstance(b[k], float):
            assert a[k] == pytest.approx(b[k], rel=1e-9), k
        else:
            assert a[k] == b[k], k
