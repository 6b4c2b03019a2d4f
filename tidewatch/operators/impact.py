"""What one hour's event did to each series: activity before, during and after it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions import calendar as cal
from tidewatch.functions.numeric import as_decimal, mean, round_ratio
from tidewatch.functions.zscore import moments, z_exceeds
from tidewatch.workspace import stored_profile


def _spans(at: str, days: int) -> tuple[Column, Column, Column, Column]:
    """Start of the span before, start and end of the event's hour, and end of the span after."""
    start, span = cal.ntz(at), F.expr(f"INTERVAL '{int(days)}' DAY")
    end = start + F.expr("INTERVAL 1 HOUR")
    return start - span, start, end, end + span


def around_event(stored: DataFrame, at: str, days: int) -> DataFrame:
    """The readings of the three spans, read from their months' partitions only."""
    first, _, _, last = _spans(at, days)
    # Labels sort like the months, and constants are folded before partitions are listed.
    months = F.col("month").between(cal.month_label(first), cal.month_label(last))
    return stored.where(months & (F.col("ds") >= first) & (F.col("ds") < last))


def event_impact(stored: DataFrame, at: str = "2023-11-24 20:00:00", days: int = 7, threshold: float = 3) -> DataFrame:
    """Per series with readings around ``at``: before_avg, event_total, after_avg, spiked and change_pct.

    ``stored`` is a readings table partitioned by its column ``month``.  The event lasts an hour, the spans before and
    after it ``days`` days each.  A series spiked if one of its readings at ``at`` itself lies more than
    ``threshold`` deviations above the mean of its whole history.
    """
    _, start, end, _ = _spans(at, days)
    around = around_event(stored, at, days)
    before, after = F.col("ds") < start, F.col("ds") >= end
    sums = around.groupBy("unique_id").agg(
        F.sum(F.when(before, F.col("y"))).alias("_before"), F.count_if(before).alias("_n_before"),
        F.sum(F.when(~before & ~after, F.col("y"))).alias("_event"),
        F.sum(F.when(after, F.col("y"))).alias("_after"), F.count_if(after).alias("_n_after"),
        # The highest reading at the instant tells whether any of them spiked.
        F.max(F.when(F.col("ds") == start, F.col("y"))).alias("y"),
    )
    # change = 100 * (after / n_after - before / n_before) / (before / n_before), from exact sums.
    old, new = F.col("_before") * as_decimal("_n_after"), F.col("_after") * as_decimal("_n_before")
    history = stored_profile(moments(stored))
    return sums.join(history, "unique_id").select(
        "unique_id", mean("_before", "_n_before").alias("before_avg"),
        F.coalesce("_event", F.lit(0)).cast("decimal(20,2)").alias("event_total"),
        mean("_after", "_n_after").alias("after_avg"),
        F.coalesce(F.col("y").isNotNull() & z_exceeds(threshold, one_sided=True), F.lit(False)).alias("spiked"),
        round_ratio((new - old) * 100, old, 2).alias("change_pct"),
    ).orderBy("unique_id")


# DuckDB statement stating what the analysis above returns for its default parameters (tests compare against it).
EVENT_IMPACT_SQL = """
WITH c AS (SELECT unique_id, ds, y, CAST(y * 100 AS HUGEINT) AS yc FROM activity_readings),
h AS (SELECT unique_id, count(*) AS n, sum(yc) AS s, sum(yc * yc) AS q FROM c GROUP BY 1),
r AS (
  SELECT c.*, ds < TIMESTAMP '2023-11-24 20:00:00' AS early, ds >= TIMESTAMP '2023-11-24 21:00:00' AS late,
         ds = TIMESTAMP '2023-11-24 20:00:00' AND n * yc > s AND (n * yc - s) * (n * yc - s) > 9 * (n * q - s * s) AS spike
  FROM c JOIN h USING (unique_id)
  WHERE ds >= TIMESTAMP '2023-11-17 20:00:00' AND ds < TIMESTAMP '2023-12-01 21:00:00'),
f AS (
  SELECT unique_id, sum(yc) FILTER (WHERE early) AS b, count(*) FILTER (WHERE early) AS nb,
         coalesce(sum(y) FILTER (WHERE NOT early AND NOT late), 0) AS event_total,
         sum(yc) FILTER (WHERE late) AS a, count(*) FILTER (WHERE late) AS na, bool_or(spike) AS spiked
  FROM r GROUP BY 1)
SELECT unique_id, b::DOUBLE / 100 / nb AS before_avg, event_total, a::DOUBLE / 100 / na AS after_avg, spiked,
       CASE WHEN b <> 0 AND na > 0 THEN
         (CASE WHEN (a * nb - b * na < 0) <> (b < 0) THEN -1 ELSE 1 END)
         * ((20000 * abs(a * nb - b * na) + abs(b * na)) // (2 * abs(b * na))) / 100.0 END AS change_pct
FROM f ORDER BY 1
"""
