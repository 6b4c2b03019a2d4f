"""The nightly run: deliveries merged into the stored readings, and every stored rollup kept current with them.

Totals could be corrected by differences, minimum and maximum can't: the largest reading may be the one
that was replaced.  The run therefore keeps one profile per series and month.  Those of the months that
deliveries touch are taken again from the merged readings; series statistics follow from the profiles
of all months, without reading the other months' readings.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.functions import calendar as cal
from tidewatch.functions.numeric import mean, pct_change
from tidewatch.functions.zscore import std_y
from tidewatch.plans import merge
from tidewatch.sources import arrivals as arrivals_src
from tidewatch.sources import store
from tidewatch.workspace import stored_profile

PROFILE_SCHEMA = T.StructType([
    T.StructField("unique_id", T.LongType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("total", T.DecimalType(20, 2)),
    T.StructField("squares", T.DecimalType(31, 4)),
    T.StructField("min_y", T.DecimalType(10, 2)),
    T.StructField("max_y", T.DecimalType(10, 2)),
    T.StructField("first_ds", T.TimestampNTZType()),
    T.StructField("last_ds", T.TimestampNTZType()),
    T.StructField("month", T.StringType()),
])


def month_profiles(readings: DataFrame) -> DataFrame:
    """One row per series and month with rows, from which totals and statistics follow."""
    y = F.col("y")
    return readings.groupBy("unique_id", cal.month_start("ds").alias("_m")).agg(
        F.count("*").alias("n_rows"), F.sum(y).alias("total"), F.sum(y * y).cast("decimal(31,4)").alias("squares"),
        F.min(y).alias("min_y"), F.max(y).alias("max_y"), F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"),
    ).withColumn("month", cal.month_text("_m")).select(*PROFILE_SCHEMA.names)


def monthly_totals(profiles: DataFrame) -> DataFrame:
    """The profiles as monthly totals: unique_id, month, monthly_total, n_rows, avg_y."""
    return profiles.select("unique_id", "month", F.col("total").alias("monthly_total"), "n_rows", mean("total", "n_rows").alias("avg_y"))


def statistics(profiles: DataFrame) -> DataFrame:
    """The profiles of all months as one statistics row per series."""
    return profiles.groupBy("unique_id").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("total").cast("decimal(20,2)").alias("total_activity"), F.sum("squares").alias("_q"),
        F.min("min_y").alias("min_y"), F.max("max_y").alias("max_y"), F.min("first_ds").alias("first_ds"), F.max("last_ds").alias("last_ds"),
    ).select(
        "unique_id", "n_rows", "total_activity", mean("total_activity", "n_rows").alias("mean_y"),
        std_y("n_rows", "total_activity", "_q").alias("std_y"), "min_y", "max_y", "first_ds", "last_ds",
    )


def refresh_profiles(profiles: merge.PartitionedTable, readings: merge.PartitionedTable, winners: DataFrame) -> None:
    """Take the profiles of the series and months that ``winners`` touch again from the merged readings."""
    touched = winners.select("unique_id", "month").distinct()
    months = F.broadcast(winners.select("month").distinct())
    fresh = month_profiles(readings.read().join(months, "month", "left_semi").join(touched, ["unique_id", "month"], "left_semi"))
    kept = profiles.read().join(months, "month", "left_semi").join(touched, ["unique_id", "month"], "left_anti")
    profiles.replace(kept.select(*PROFILE_SCHEMA.names).unionByName(fresh))


def changed_months(before: DataFrame, winners: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per series and month that deliveries touched: the total before and after, and how many keys were replaced or added.

    ``before`` holds the readings without any of the deliveries, ``profiles`` those of the merged readings.
    """
    touched = winners.select("unique_id", "ds", "month")
    present = before.join(touched.select("unique_id", "ds"), ["unique_id", "ds"], "left_semi").select("unique_id", "ds").distinct()
    keys = touched.join(present.withColumn("_present", F.lit(True)), ["unique_id", "ds"], "left").groupBy("unique_id", "month").agg(
        F.count("_present").alias("keys_replaced"), F.count_if(F.col("_present").isNull()).alias("keys_added")
    )
    earlier = month_profiles(before).select("unique_id", "month", F.col("total").alias("total_before"))
    later = profiles.select("unique_id", "month", F.col("total").alias("total_after"))
    return keys.join(earlier, ["unique_id", "month"], "left").join(later, ["unique_id", "month"]).select(
        "unique_id", "month", "total_before", "total_after", "keys_replaced", "keys_added",
        pct_change("total_after", "total_before").alias("change_pct"),
    ).orderBy("unique_id", "month")


def refresh(spark: SparkSession, readings: DataFrame, arrivals: DataFrame, folder: str) -> DataFrame:
    """Merge ``arrivals`` into the readings stored in ``folder`` and bring its rollups up to date; return the changed months.

    ``readings`` are stored there on the first run.  The folder then holds the tables ``readings``, ``daily`` (daily totals) and ``profiles``
    by month, ``statistics`` by series, and ``quarantine`` with the rejected deliveries.  Every step can be repeated, and
    partitions are replaced whole, so a run that was stopped anywhere is finished by running it again.
    """
    table, daily, staging = (os.path.join(folder, name) for name in ("readings", "daily", "staging"))
    profiles = merge.PartitionedTable(spark, os.path.join(folder, "profiles"), PROFILE_SCHEMA, "month", staging)
    merged = merge.readings_by_month(spark, table, staging)
    if not merge.path_exists(spark, os.path.join(table, "_SUCCESS")):
        store.store_readings_by_month(readings, table)
    if not merge.path_exists(spark, os.path.join(daily, "_SUCCESS")):
        merge.store_daily_rollup(merged.read().drop("month"), daily)
    if not merge.path_exists(spark, os.path.join(profiles.path, "_SUCCESS")):
        store.write_table(month_profiles(merged.read()), profiles.path, ["month"])

    validated = arrivals_src.validate_arrivals(arrivals)
    store.write_table(validated.where(F.col("status") != arrivals_src.OK), os.path.join(folder, "quarantine"))
    accepted = stored_profile(arrivals_src.latest_per_key(arrivals_src.valid_arrivals(arrivals)))
    winners = merge.upsert_by_month(spark, table, accepted, staging)
    merge.refresh_daily_rollup(spark, daily, table, winners, staging)
    refresh_profiles(profiles, merged, winners)
    store.write_table(statistics(profiles.read()), os.path.join(folder, "statistics"))
    return changed_months(readings, winners, profiles.read())
