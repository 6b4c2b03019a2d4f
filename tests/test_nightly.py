"""The nightly run over small deliveries made up for the test, also when it is stopped and repeated."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest

from tests.compare import assert_same_rows
from tidewatch.operators import impact, rollups
from tidewatch.plans import jobs, merge, nightly
from tidewatch.sources import store
from tidewatch.sources.arrivals import ARRIVALS_SCHEMA
from tidewatch.sources.readings import READINGS_SCHEMA


def _at(month, day, hour=0):
    return dt.datetime(2024, month, day, hour)


READINGS = [
    (_at(1, 5), Decimal("100"), 1), (_at(1, 6), Decimal("2"), 1), (_at(1, 6), Decimal("2"), 1), (_at(2, 1), Decimal("7"), 1),
    (_at(1, 5), Decimal("5"), 2), (_at(2, 9), Decimal("0"), 2), (_at(3, 1), Decimal("4"), 3),
]
ARRIVALS = [  # id, batch, arrived, series, time, value
    (1, 1, _at(4, 1), 1, _at(1, 5), 3.0),  # replaces the largest reading
    (2, 1, _at(4, 1), 1, _at(1, 6), 2.0),  # two equal rows become one
    (2, 1, _at(4, 1), 1, _at(1, 6), 2.0),
    (3, 1, _at(4, 1), 2, _at(2, 9), 9.0),
    (4, 2, _at(4, 2), 2, _at(2, 9), 8.0),  # a later correction wins
    (5, 2, _at(4, 2), 2, _at(2, 10), 1.005),
    (6, 2, _at(4, 2), 9, _at(5, 1), 1.0),  # a new series in a new month
    (7, 2, _at(4, 2), 3, _at(3, 1), None),
    (8, 2, _at(4, 2), 3, _at(3, 1), math.nan),
    (9, 2, _at(4, 2), 3, _at(3, 1), 1e9),
]
CHANGED = [  # series, month, before, after, replaced, added, change
    (1, "2024-01", 104, 5, 2, 0, -95.19),
    (2, "2024-02", 0, Decimal("9.01"), 1, 1, None),
    (9, "2024-05", None, 1, 0, 1, None),
]


def _tables(spark, folder):
    merged = store.read_by_month(spark, f"{folder}/readings").select("ds", "y", "unique_id")
    profiles = spark.read.schema(nightly.PROFILE_SCHEMA).parquet(f"{folder}/profiles")
    daily = spark.read.schema(merge.DAILY_SCHEMA).parquet(f"{folder}/daily").drop("month")
    kept = {
        "daily": (daily, rollups.series_daily_totals(merged)),
        "monthly": (nightly.monthly_totals(profiles), rollups.series_monthly_totals(merged)),
        "statistics": (spark.read.parquet(f"{folder}/statistics"), rollups.series_statistics(merged)),
    }
    return merged, kept


def _check(spark, report, folder):
    assert_same_rows([tuple(r) for r in report.collect()], CHANGED, ordered=True)
    merged, kept = _tables(spark, folder)
    assert merged.count() == 8 and merged.where("unique_id = 1").agg({"y": "max"}).first()[0] == 7
    for name, (stored, fresh) in kept.items():
        assert stored.columns == fresh.columns
        assert_same_rows([tuple(r) for r in stored.collect()], [tuple(r) for r in fresh.collect()], label=name)
    assert {r["status"] for r in spark.read.parquet(f"{folder}/quarantine").collect()} == {"null_y", "nan_y", "out_of_range"}


@pytest.fixture
def feed(spark):
    return spark.createDataFrame(READINGS, READINGS_SCHEMA), spark.createDataFrame(ARRIVALS, ARRIVALS_SCHEMA)


def test_rollups_stay_current_and_changes_are_reported(spark, feed, tmp_path):
    for _ in range(2):
        _check(spark, nightly.refresh(spark, *feed, str(tmp_path)), tmp_path)


@pytest.mark.parametrize("step", ["upsert_by_month", "refresh_daily_rollup", "store_daily_rollup"])
def test_a_stopped_run_is_finished_by_the_next(spark, feed, tmp_path, monkeypatch, step):
    done = getattr(merge, step)

    def stop(*args):
        done(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(merge, step, stop)
        with pytest.raises(KeyboardInterrupt):
            nightly.refresh(spark, *feed, str(tmp_path))
    _check(spark, nightly.refresh(spark, *feed, str(tmp_path)), tmp_path)


def test_an_event_is_read_from_its_months_only(spark, data_dir, tmp_path):
    stored = store.store_readings_by_month(jobs.readings(spark, data_dir), str(tmp_path / "readings"))
    around = impact.around_event(stored, "2023-11-24 20:00:00", 7)
    months = {r[0] for r in around.selectExpr("input_file_name() AS f").selectExpr("regexp_extract(f, 'month=([^/]*)', 1)").distinct().collect()}
    plan = around._jdf.queryExecution().executedPlan().toString()
    assert months == {"2023-11", "2023-12"} and "PartitionFilters: [isnotnull(month" in plan
    assert "month#" in plan.split("PartitionFilters: ")[1].split("PushedFilters")[0] and ">= 2023-11" in plan and "<= 2023-12" in plan
    got = impact.event_impact(stored)
    spiking = jobs.systemic_spikes(spark, data_dir).where("ds = '2023-11-24 20:00:00'").first()["series_spiking"]
    assert got.where("spiked").count() == spiking
