"""How the delivery feed behaves: lateness of accepted readings per delivery day.

A reading is late when it arrives 24 hours or more after its reading time.
The share of late readings and the longest delay per day tell how far back
a stream's watermark and the stored rollups' refresh window must reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions import calendar as cal
from tidewatch.functions.numeric import as_decimal, pct_of
from tidewatch.functions.sqltext import exact_round
from tidewatch.sources.arrivals import valid_arrivals

MICROS_PER_DAY = 86_400_000_000


def arrival_lateness_report(arrivals: DataFrame) -> DataFrame:
    """Per day of arrival: accepted readings, late ones, their share and the longest delay in whole days.

    Accepted readings are one per ``arrival_id`` with a valid value.  Delays
    are exact microsecond differences; ``max_delay_days`` is the longest
    delay floored to whole days.  A grouped aggregate per day, combined
    map-side.
    """
    delay = cal.micros_between("ds", "arrived_at")
    late = F.col("arrived_at") >= F.col("ds") + F.expr("INTERVAL 24 HOURS")
    per_day = (
        valid_arrivals(arrivals)
        .groupBy(cal.day("arrived_at").alias("arrival_day"))
        .agg(
            F.count(F.lit(1)).alias("accepted_rows"),
            F.count_if(late).alias("late_rows"),
            F.max(delay).alias("_max_us"),
        )
    )
    return per_day.select(
        "arrival_day",
        "accepted_rows",
        F.col("late_rows").cast("long").alias("late_rows"),
        pct_of(as_decimal("late_rows"), as_decimal("accepted_rows")).alias("late_pct"),
        F.floor(F.col("_max_us") / F.lit(float(MICROS_PER_DAY))).cast("long").alias("max_delay_days"),
    ).orderBy("arrival_day")


# DuckDB statement stating what the report returns (tests compare against it).
ARRIVAL_LATENESS_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT ON (arrival_id) * FROM reading_arrivals),
v AS (SELECT * FROM d WHERE y IS NOT NULL AND NOT isnan(y) AND abs(y) < 1e9
                         AND abs(round(y::DECIMAL(38, 6), 2)) < 100000000),
g AS (SELECT arrived_at::DATE AS arrival_day, count(*) AS accepted_rows,
             count(*) FILTER (WHERE arrived_at >= ds + INTERVAL 24 HOUR) AS late_rows,
             max(epoch_us(arrived_at) - epoch_us(ds)) AS max_us
      FROM v GROUP BY 1)
SELECT arrival_day, accepted_rows, late_rows,
       {exact_round('100 * late_rows', 'accepted_rows', 2)} AS late_pct,
       floor(max_us / 86400000000.0)::BIGINT AS max_delay_days
FROM g ORDER BY arrival_day
"""
