"""Conforming other tables to the readings schema, and zone-free time differences."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tidewatch.functions import calendar as cal
from tidewatch.sources.readings import conform_readings


def test_renamed_columns_are_conformed(spark):
    table = spark.createDataFrame([("7", "2024-03-10 02:30:00", 1.255)], "store string, at string, visits double")
    fitting, rejected = conform_readings(table, "store", "at", "visits")
    assert fitting.schema.simpleString() == "struct<ds:timestamp_ntz,y:decimal(10,2),unique_id:bigint>"
    assert tuple(fitting.first()) == (dt.datetime(2024, 3, 10, 2, 30), Decimal("1.26"), 7) and rejected.count() == 0


def test_bad_rows_are_kept_apart_and_stop_nothing(spark):
    good = [(1, "2024-03-10 02:30:00.000001", "0"), (1, "2024-03-10 02:30:00.000001", "0"), (2, "2024-03-10", "-99999999.994")]
    bad = [(None, "2024-03-10", "1"), (3, None, "1"), (3, "2024-02-30", "1"), (3, "2024-03-10", None), (3, "2024-03-10", "many"),
           (3, "2024-03-10", "NaN"), (3, "2024-03-10", "-Infinity"), (3, "2024-03-10", "99999999.995")]
    table = spark.createDataFrame([(*row, "note") for row in good + bad], "unique_id int, ds string, y string, month string")
    fitting, rejected = conform_readings(table)
    assert sorted(fitting.select("unique_id", "y").collect()) == [(1, 0), (1, 0), (2, Decimal("-99999999.99"))]
    assert fitting.first()["ds"].microsecond == 1
    assert rejected.columns == table.columns and sorted(map(str, rejected.collect())) == sorted(
        map(str, table.where("unique_id IS NULL OR unique_id = 3").collect()))


def test_ids_are_never_cut_off_and_huge_values_never_wrap(spark):
    rows = [(7.0, 0.125), (7.5, 1.0), (1e30, 1.0), (float("nan"), 1.0), (8.0, float("nan")), (8.0, float("inf")), (8.0, 1e300)]
    table = spark.createDataFrame(rows, "unique_id double, y double").selectExpr("*", "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS ds")
    fitting, rejected = conform_readings(table)
    assert [(r["unique_id"], r["y"]) for r in fitting.collect()] == [(7, Decimal("0.13"))] and rejected.count() == 6


def test_differences_ignore_the_session_time_zone(spark):
    table = spark.sql("SELECT TIMESTAMP_NTZ '2024-03-10 01:00:00' a, TIMESTAMP_NTZ '2024-03-10 04:00:00.000001' b")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = table.select(cal.hours_between("a", F.date_trunc("HOUR", "b").cast("timestamp_ntz")), cal.micros_between("a", "b")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(got) == (3, 3 * 3_600_000_000 + 1)


def test_month_label_has_at_least_four_digits_for_the_year(spark):
    years = spark.createDataFrame([(7,), (999,), (2024,), (12024,)], "y int")
    labels = years.select(cal.month_label(F.make_timestamp_ntz("y", F.lit(3), *[F.lit(1)] * 4))).collect()
    assert [r[0] for r in labels] == ["0007-03", "0999-03", "2024-03", "12024-03"]
