"""The regular time grid: one value per series per hour (or day), zero where nothing was read.

Raw readings are sparse, may repeat and, for some series, arrive several
times an hour.  These operators fold readings into hour or day buckets and
measure series against the full grid of the table's time range.  Grid-based
measures are computed from the non-empty buckets plus the grid size wherever
the empty buckets only contribute zeros, so the full grid is materialised only
when it is itself the result.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions import calendar as cal
from tidewatch.functions.numeric import as_decimal, pct_of, round_double, round_ratio
from tidewatch.functions.sqltext import cents, exact_round
from tidewatch.functions.zscore import std_y, with_spread, z_exceeds, z_value

#: Readings that one task of the grid audit compares, on average.
AUDIT_ROWS = 1_000_000


def _zero() -> Column:
    return F.lit(Decimal("0.00")).cast("decimal(20,2)")


def _bucket_sums(readings: DataFrame, unit: str) -> DataFrame:
    return readings.groupBy("unique_id", bucket_of(F.col("ds"), unit).alias("ds")).agg(
        F.sum("y").cast("decimal(20,2)").alias("y")
    )


def bucket_of(ts: Column, unit: str) -> Column:
    """Start of the hour or day holding a reading time."""
    return cal.hour_start(ts) if unit == "hour" else cal.day_start(ts)


def _bounds(readings: DataFrame, unit: str) -> tuple[Column, Column]:
    """First and last bucket of the whole table, as scalar subqueries."""
    b = readings.agg(F.min("ds").alias("lo"), F.max("ds").alias("hi"))
    lo = b.select(bucket_of(F.col("lo"), unit)).scalar()
    hi = b.select(bucket_of(F.col("hi"), unit)).scalar()
    return lo, hi


def _step(unit: str) -> Column:
    return F.expr("INTERVAL 1 HOUR") if unit == "hour" else F.expr("INTERVAL 1 DAY")


def _regularize(readings: DataFrame, unit: str) -> DataFrame:
    sums = _bucket_sums(readings, unit)
    lo, hi = _bounds(readings, unit)
    grid = (
        readings.select("unique_id")
        .distinct()
        .select("unique_id", F.explode(F.sequence(lo, hi, _step(unit))).alias("ds"))
    )
    return grid.join(sums, ["unique_id", "ds"], "left").select(
        "ds", F.coalesce("y", _zero()).alias("y"), "unique_id"
    )


def regularize_hourly(readings: DataFrame) -> DataFrame:
    """Full hourly grid: every series times every hour of the table's range, summed, 0 when empty.

    Each series row is expanded with ``explode(sequence(...))`` over the
    table's hour range and left-joined to the hourly sums on (series, hour).
    """
    return _regularize(readings, "hour")


def regularize_daily(readings: DataFrame) -> DataFrame:
    """Full daily grid: every series times every date of the table's range, summed, 0 when empty."""
    return _regularize(readings, "day")


def _hours_in_range(readings: DataFrame) -> Column:
    lo, hi = _bounds(readings, "hour")
    return cal.hours_between(lo, hi) + F.lit(1)


def grid_active_rate(readings: DataFrame) -> DataFrame:
    """Share of the grid's clock hours in which each series had a positive hourly sum.

    Empty hours are inactive, so only non-empty hourly sums are counted and
    the denominator is the number of hours in the table's range.
    """
    hours = _hours_in_range(readings)
    sums = _bucket_sums(readings, "hour")
    return (
        sums.groupBy("unique_id")
        .agg(F.count_if(F.col("y") > 0).cast("long").alias("active_hours"))
        .select("unique_id", hours.cast("long").alias("total_hours"), "active_hours")
        .withColumn("active_rate_pct", pct_of(as_decimal("active_hours"), as_decimal("total_hours")))
        .orderBy(F.desc("active_rate_pct"), F.asc("unique_id"))
    )


def grid_zscore_anomalies(readings: DataFrame, threshold: float = 5) -> DataFrame:
    """Z-score anomalies over the hourly grid, where empty hours count as zero readings.

    Moments over the grid need only the non-empty hourly sums: empty hours add
    nothing to the sums and sums of squares, only to the count, which is the
    grid size for every series.  Non-empty hours are scored directly.  Empty
    hours of a series are generated only when a zero reading is itself
    anomalous for that series, since they are then all part of the result.
    """
    hours = _hours_in_range(readings)
    sums = _bucket_sums(readings, "hour")
    stats = with_spread(sums.groupBy("unique_id").agg(
        F.sum("y").alias("s"), F.sum(F.col("y") * F.col("y")).alias("q")
    ).withColumn("n", hours.cast("long")))
    scored = sums.join(stats, "unique_id")
    observed = scored.where(z_exceeds(threshold))

    lo, hi = _bounds(readings, "hour")
    zero_flagged = stats.where(z_exceeds(threshold, value=_zero()))
    empty_hours = (
        zero_flagged.select(
            "unique_id", "n", "s", "q", "v", "mean_d", "sd_d",
            F.explode(F.sequence(lo, hi, _step("hour"))).alias("ds"),
        )
        .join(sums.select("unique_id", "ds"), ["unique_id", "ds"], "left_anti")
        .withColumn("y", _zero())
    )
    columns = [
        "unique_id",
        "ds",
        "y",
        round_ratio("s", as_decimal("n"), 2).alias("mean_y"),
        round_double(std_y(), 2).alias("std_y"),
        round_double(z_value(), 2).alias("z_score"),
    ]
    return (
        observed.select(*columns)
        .unionByName(empty_hours.select(*columns))
        .orderBy(F.desc("z_score"), F.asc("unique_id"), F.asc("ds"))
    )


def series_outage_windows(readings: DataFrame, min_hours: int = 24) -> DataFrame:
    """Runs of at least ``min_hours`` empty clock hours inside each series' reporting span.

    Readings are folded to distinct (series, hour) first, so the per-series
    window sees one row per reported hour however many readings an hour
    holds: its size is bounded by the time span, not by the series' volume.
    Hours before a series' first or after its last reading are not outages.
    """
    hours = readings.select("unique_id", cal.hour_start("ds").alias("hour")).distinct()
    after = F.lead("hour").over(Window.partitionBy("unique_id").orderBy("hour"))
    gaps = hours.select("unique_id", "hour", after.alias("_next")).select(
        "unique_id",
        (F.col("hour") + _step("hour")).alias("outage_start"),
        (F.col("_next") - _step("hour")).alias("outage_end"),
        (cal.hours_between(F.col("hour"), F.col("_next")) - 1).cast("long").alias("missing_hours"),
    )
    return gaps.where(F.col("missing_hours") >= min_hours).orderBy("unique_id", "outage_start")


def reading_grid_audit(readings: DataFrame) -> DataFrame:
    """Per series: how far the raw readings are from one reading per hour.

    Rows are shuffled once by (series, hour); the three nested aggregates
    (by reading, by time, by hour) reuse that partitioning, and only the
    per-hour summary is shuffled again to finish per series.  The number of
    tasks follows the number of rows, so a task's memory doesn't grow with the table.
    """
    tasks = readings.count() // AUDIT_ROWS + 1
    by_hour = readings.withColumn("_h", cal.hour_start("ds")).repartition(tasks, "unique_id", "_h")
    per_reading = by_hour.groupBy("unique_id", "_h", "ds", "y").agg(F.count(F.lit(1)).alias("_c"))
    per_time = per_reading.groupBy("unique_id", "_h", "ds").agg(
        F.sum("_c").alias("_c"),
        F.count(F.lit(1)).alias("_pairs"),
        F.sum(F.when(F.col("y") < 0, F.col("_c")).otherwise(0)).alias("_neg"),
        F.sum(F.when(F.col("y") == 0, F.col("_c")).otherwise(0)).alias("_zero"),
    )
    per_hour = per_time.groupBy("unique_id", "_h").agg(
        F.sum("_c").alias("_c"),
        F.sum("_pairs").alias("_pairs"),
        F.count(F.lit(1)).alias("_times"),
        F.sum("_neg").alias("_neg"),
        F.sum("_zero").alias("_zero"),
        F.sum(F.when(F.col("ds") != F.col("_h"), F.col("_c")).otherwise(0)).alias("_off"),
    )
    per_series = per_hour.groupBy("unique_id").agg(
        F.sum("_c").alias("n_rows"),
        F.sum("_pairs").alias("_pairs"),
        F.sum("_times").alias("_times"),
        F.sum("_off").alias("off_hour_rows"),
        F.sum("_neg").alias("negative_rows"),
        F.sum("_zero").alias("zero_rows"),
        F.min("_h").alias("first_hour"),
        F.max("_h").alias("last_hour"),
        F.count(F.lit(1)).alias("_hours"),
    )
    return per_series.select(
        "unique_id",
        F.col("n_rows").cast("long").alias("n_rows"),
        (F.col("n_rows") - F.col("_pairs")).cast("long").alias("repeated_rows"),
        (F.col("n_rows") - F.col("_times")).cast("long").alias("repeated_times"),
        F.col("off_hour_rows").cast("long").alias("off_hour_rows"),
        F.col("negative_rows").cast("long").alias("negative_rows"),
        F.col("zero_rows").cast("long").alias("zero_rows"),
        "first_hour",
        "last_hour",
        (cal.hours_between(F.col("first_hour"), F.col("last_hour")) + 1 - F.col("_hours"))
        .cast("long")
        .alias("missing_hours"),
    ).orderBy("unique_id")


def series_time_slice(readings: DataFrame, unique_id: int = 7001, start: str = "2024-01-01 00:00:00",
                      stop: str = "2024-02-01 00:00:00") -> DataFrame:
    """One series' readings with ``start <= ds < stop``, in time order.

    All three predicates are pushed to the scan; on a table stored by month
    or by series they also prune partitions, buckets or row groups.
    """
    return (
        readings.where(
            (F.col("unique_id") == F.lit(unique_id))
            & (F.col("ds") >= cal.ntz(start))
            & (F.col("ds") < cal.ntz(stop))
        )
        .select("ds", "y", "unique_id")
        .orderBy("ds", "y")
    )


# DuckDB statements stating what the analyses above return (tests compare against them).
_HOURLY_GRID_SQL = """
WITH b AS (SELECT date_trunc('hour', min(ds)) AS lo, date_trunc('hour', max(ds)) AS hi FROM activity_readings),
hrs AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ds FROM b),
ids AS (SELECT DISTINCT unique_id FROM activity_readings),
t AS (SELECT unique_id, date_trunc('hour', ds) AS ds, sum(y) AS y FROM activity_readings GROUP BY 1, 2),
grid AS (
  SELECT hrs.ds, CAST(coalesce(t.y, 0) AS DECIMAL(20, 2)) AS y, ids.unique_id
  FROM ids CROSS JOIN hrs LEFT JOIN t ON t.unique_id = ids.unique_id AND t.ds = hrs.ds)
"""

REGULARIZE_HOURLY_SQL = _HOURLY_GRID_SQL + "SELECT ds, y, unique_id FROM grid"

REGULARIZE_DAILY_SQL = """
WITH b AS (SELECT CAST(min(ds) AS DATE) AS lo, CAST(max(ds) AS DATE) AS hi FROM activity_readings),
days AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY))
                AS TIMESTAMP) AS ds FROM b),
ids AS (SELECT DISTINCT unique_id FROM activity_readings),
t AS (SELECT unique_id, CAST(CAST(ds AS DATE) AS TIMESTAMP) AS ds, sum(y) AS y FROM activity_readings GROUP BY 1, 2)
SELECT days.ds, CAST(coalesce(t.y, 0) AS DECIMAL(20, 2)) AS y, ids.unique_id
FROM ids CROSS JOIN days LEFT JOIN t ON t.unique_id = ids.unique_id AND t.ds = days.ds
"""

GRID_ACTIVE_RATE_SQL = _HOURLY_GRID_SQL + f"""
SELECT unique_id, count(*) AS total_hours, count(*) FILTER (WHERE y > 0) AS active_hours,
       {exact_round('100 * count(*) FILTER (WHERE y > 0)', 'count(*)', 2)} AS active_rate_pct
FROM grid GROUP BY 1 ORDER BY active_rate_pct DESC, unique_id
"""

GRID_ZSCORE_ANOMALIES_SQL = _HOURLY_GRID_SQL + f""",
c AS (SELECT unique_id, ds, y, {cents('y')} AS yc FROM grid),
m AS (SELECT unique_id, count(*) AS n, sum(yc) AS s, sum(yc * yc) AS q FROM c GROUP BY 1),
z AS (SELECT c.*, m.n, m.s, m.n * c.yc - m.s AS dev, m.n * m.q - m.s * m.s AS v FROM c JOIN m USING (unique_id))
SELECT unique_id, ds, y, {exact_round('s', 'n * 100', 2)} AS mean_y, round(sqrt(v::DOUBLE) / n / 100, 2) AS std_y,
       round(dev::DOUBLE / sqrt(v::DOUBLE), 2) AS z_score
FROM z WHERE v > 0 AND dev * dev > 25 * v ORDER BY z_score DESC, unique_id, ds
"""

READING_GRID_AUDIT_SQL = """
SELECT unique_id, count(*) AS n_rows, count(*) - count(DISTINCT struct_pack(ds, y)) AS repeated_rows,
       count(*) - count(DISTINCT ds) AS repeated_times,
       count(*) FILTER (WHERE ds <> date_trunc('hour', ds)) AS off_hour_rows,
       count(*) FILTER (WHERE y < 0) AS negative_rows, count(*) FILTER (WHERE y = 0) AS zero_rows,
       date_trunc('hour', min(ds)) AS first_hour, date_trunc('hour', max(ds)) AS last_hour,
       date_diff('hour', date_trunc('hour', min(ds)), date_trunc('hour', max(ds))) + 1
         - count(DISTINCT date_trunc('hour', ds)) AS missing_hours
FROM activity_readings GROUP BY 1 ORDER BY 1
"""

SERIES_TIME_SLICE_SQL = """
SELECT ds, y, unique_id FROM activity_readings
WHERE unique_id = 7001 AND ds >= TIMESTAMP '2024-01-01 00:00:00' AND ds < TIMESTAMP '2024-02-01 00:00:00'
ORDER BY ds, y
"""

SERIES_OUTAGE_WINDOWS_SQL = """
WITH h AS (SELECT DISTINCT unique_id, date_trunc('hour', ds) AS hour FROM activity_readings),
n AS (SELECT unique_id, hour, lead(hour) OVER (PARTITION BY unique_id ORDER BY hour) AS nxt FROM h)
SELECT unique_id, hour + INTERVAL 1 HOUR AS outage_start, nxt - INTERVAL 1 HOUR AS outage_end,
       CAST(date_diff('hour', hour, nxt) - 1 AS BIGINT) AS missing_hours
FROM n WHERE nxt IS NOT NULL AND date_diff('hour', hour, nxt) - 1 >= 24
ORDER BY unique_id, outage_start
"""
