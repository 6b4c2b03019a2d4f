"""Delivery feed: validation, winners per key, merging into stored readings and the daily rollup refresh.

Inputs are small rows built here, including odd ones (NULL, NaN, infinite and
out-of-range values, redelivered copies, corrections, ties on arrival time).
Results are checked against plain-Python versions of the same rules.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import shutil
import tempfile
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tidewatch.plans import merge
from tidewatch.sources import arrivals as arr
from tidewatch.sources.readings import READINGS_SCHEMA
from tidewatch.sources.store import read_by_month, store_readings_by_month

T0 = dt.datetime(2024, 7, 1, 10, 0, 0)


def _t(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


# (arrival_id, batch_id, arrived_at, unique_id, ds, y)
FEED = [
    (1, 1, _t(1), 10, _t(0), 5.0),
    (1, 1, _t(1), 10, _t(0), 5.0),  # redelivered copy
    (2, 1, _t(1), 11, _t(0), None),
    (3, 1, _t(1), 11, _t(-1), float("nan")),
    (4, 1, _t(1), 12, _t(0), float("inf")),
    (5, 1, _t(1), 12, _t(-2), 1e10),
    (6, 1, _t(1), 12, _t(-3), 99999999.994),  # rounds to 99999999.99: valid
    (7, 1, _t(1), 12, _t(-4), 99999999.995),  # rounds to 100000000.00: out of range
    (8, 1, _t(1), 13, _t(0), -3.125),
    (9, 2, _t(2), 10, _t(0), 7.0),  # correction of (10, t0)
    (10, 2, _t(2), 10, _t(0), 8.0),  # same arrival time, larger id wins
    (11, 2, _t(2), 14, _t(-30 * 24), 0.0),  # late by 30 days
    (12, 3, _t(3), 13, _t(0), float("-inf")),
    (13, 3, _t(3), 15, _t(0.5), 2.5),  # sub-hour time
]


def _round2(v: float) -> Decimal:
    return Decimal(repr(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def _expected_status(y):
    if y is None:
        return "null_y", None
    if math.isnan(y):
        return "nan_y", None
    if math.isinf(y) or abs(_round2(y)) >= Decimal("100000000"):
        return "out_of_range", None
    return "ok", _round2(y)


@pytest.fixture()
def feed(spark):
    return spark.createDataFrame(FEED, arr.ARRIVALS_SCHEMA)


def test_validate_marks_each_delivery_once(feed):
    got = {r.arrival_id: (r.status, r.y) for r in arr.validate_arrivals(feed).collect()}
    want = {}
    for aid, _, _, _, _, y in FEED:
        want[aid] = _expected_status(y)
    assert got == want


def test_latest_per_key_picks_latest_then_largest_id(feed):
    winners = {(r.unique_id, r.ds): (r.arrival_id, r.y) for r in arr.latest_per_key(arr.valid_arrivals(feed)).collect()}
    best = {}
    for aid, _, at, uid, ds, y in FEED:
        status, value = _expected_status(y)
        if status != "ok":
            continue
        if (uid, ds) not in best or (at, aid) > best[(uid, ds)][0]:
            best[(uid, ds)] = ((at, aid), aid, value)
    assert winners == {k: (v[1], v[2]) for k, v in best.items()}
    assert winners[(10, _t(0))] == (10, Decimal("8.00"))


# Stored readings: repeats of a key, a key with a second value, and keys without deliveries.
STORED = [
    (_t(0), Decimal("1.00"), 10),
    (_t(0), Decimal("1.00"), 10),
    (_t(0), Decimal("2.00"), 10),
    (_t(-1), Decimal("4.00"), 10),
    (_t(0), Decimal("3.00"), 13),
    (_t(-24 * 40), Decimal("6.00"), 14),
    (_t(5), Decimal("9.00"), 16),
]


def _merged_by_hand():
    winners = {}
    for aid, _, at, uid, ds, y in FEED:
        status, value = _expected_status(y)
        if status == "ok" and ((uid, ds) not in winners or (at, aid) > winners[(uid, ds)][0]):
            winners[(uid, ds)] = ((at, aid), value)
    kept = [r for r in STORED if (r[2], r[0]) not in winners]
    added = [(ds, v[1], uid) for (uid, ds), v in winners.items()]
    return sorted(kept + added)


def test_merge_readings_replaces_every_row_of_a_winning_key(spark, feed):
    current = spark.createDataFrame(STORED, READINGS_SCHEMA)
    winners = arr.latest_per_key(arr.valid_arrivals(feed))
    got = sorted(tuple(r) for r in merge.merge_readings(current, winners).collect())
    assert got == _merged_by_hand()


def test_upsert_by_month_rewrites_only_touched_months_and_is_idempotent(spark, feed):
    root = tempfile.mkdtemp(prefix="upsert-")
    table = os.path.join(root, "readings")
    store_readings_by_month(spark.createDataFrame(STORED, READINGS_SCHEMA), table)
    untouched = os.path.join(table, "month=2024-05")
    before = sorted(os.listdir(untouched))
    accepted = arr.valid_arrivals(feed)
    merge.upsert_by_month(spark, table, accepted, os.path.join(root, "staging"))
    first = sorted(tuple(r) for r in read_by_month(spark, table).select("ds", "y", "unique_id").collect())
    assert first == _merged_by_hand()
    assert sorted(os.listdir(untouched)) == before
    merge.upsert_by_month(spark, table, accepted, os.path.join(root, "staging"))
    again = sorted(tuple(r) for r in read_by_month(spark, table).select("ds", "y", "unique_id").collect())
    assert again == first


def test_merge_stopped_while_replacing_partitions_loses_nothing(spark, feed, monkeypatch):
    root = tempfile.mkdtemp(prefix="stopped-")
    table = os.path.join(root, "readings")
    store_readings_by_month(spark.createDataFrame(STORED, READINGS_SCHEMA), table)
    accepted = arr.valid_arrivals(feed)
    touched = "month=" + _t(0).strftime("%Y-%m")

    def stop(self):
        """What a stop between deleting an old partition and renaming the new one leaves."""
        shutil.rmtree(os.path.join(table, touched))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(merge.PartitionedTable, "_apply", stop)
        merge.upsert_by_month(spark, table, accepted, os.path.join(root, "staging"))
    assert not os.path.exists(os.path.join(table, touched))
    merge.upsert_by_month(spark, table, accepted, os.path.join(root, "staging"))
    assert sorted(tuple(r) for r in read_by_month(spark, table).select("ds", "y", "unique_id").collect()) == _merged_by_hand()


def test_source_version_changes_with_the_files(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="version-"), "t")
    spark.range(3).write.parquet(folder)
    before = merge.source_version(spark, folder)
    assert merge.source_version(spark, folder) == before
    spark.range(3).write.mode("append").parquet(folder)
    assert merge.source_version(spark, folder) != before


def test_refresh_daily_rollup_equals_full_recompute(spark, feed):
    root = tempfile.mkdtemp(prefix="rollup-")
    table = os.path.join(root, "readings")
    rollup = os.path.join(root, "daily")
    store_readings_by_month(spark.createDataFrame(STORED, READINGS_SCHEMA), table)
    merge.store_daily_rollup(read_by_month(spark, table).drop("month"), rollup)
    accepted = arr.valid_arrivals(feed)
    for _ in range(2):
        winners = merge.upsert_by_month(spark, table, accepted, os.path.join(root, "staging"))
        merge.refresh_daily_rollup(spark, rollup, table, winners, os.path.join(root, "staging"))
    got = sorted(
        tuple(r) for r in spark.read.parquet(rollup).select("unique_id", "day", "daily_total", "n_rows").collect()
    )
    totals = defaultdict(lambda: [Decimal("0.00"), 0])
    for ds, y, uid in _merged_by_hand():
        totals[(uid, ds.date())][0] += y
        totals[(uid, ds.date())][1] += 1
    assert got == sorted((k[0], k[1], v[0], v[1]) for k, v in totals.items())


def test_status_needs_no_python(feed):
    plan = arr.validate_arrivals(feed).select(F.col("status"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
