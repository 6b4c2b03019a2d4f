"""How series come, stay and go from month to month: where growth comes from, and what each launch month brings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions import calendar as cal
from tidewatch.functions.numeric import as_decimal, pct_of, round_ratio


def _series_months(readings: DataFrame) -> DataFrame:
    """Per series and month with rows: ``total``, whether it was ``active`` (a positive reading), and its first active month."""
    months = readings.groupBy("unique_id", cal.month_start("ds").alias("month")).agg(
        F.sum("y").cast("decimal(20,2)").alias("total"), F.max(F.col("y") > 0).alias("active")
    )
    first = F.min(F.when(F.col("active"), F.col("month"))).over(Window.partitionBy("unique_id"))
    return months.withColumn("launch", first)


def _last_month(readings: DataFrame):
    return readings.agg(F.max("ds").alias("_last")).select(cal.month_start("_last")).scalar()


def activity_bridge(readings: DataFrame) -> DataFrame:
    """Each month's change in total activity by what its series did: month, kind, n_series, change.

    A series with a positive reading in a month is active then: ``new``, ``returned`` after a month or more without,
    or ``grown``, ``shrunk`` or ``steady`` against the month before.  An inactive one is ``lost`` if it was active the month
    before, else ``idle``.  The changes of a month add up to that of the total.  Every month's figures are
    also handed to the next month, where they meet its own in one grouped aggregate.
    """
    months = _series_months(readings)
    now = months.select("unique_id", "launch", "month", "total", "active", F.lit(0).cast("decimal(20,2)").alias("earlier"),
                        F.lit(False).alias("was_active"))
    then = months.select(
        "unique_id", "launch", F.add_months("month", 1).alias("month"), F.lit(0).cast("decimal(20,2)").alias("total"),
        F.lit(False).alias("active"), F.col("total").alias("earlier"), F.col("active").alias("was_active"),
    ).where(F.col("month") <= _last_month(readings))
    change = F.col("total") - F.col("earlier")
    kind = (
        F.when(F.col("active") & (F.col("month") == F.col("launch")), "new")
        .when(F.col("active") & ~F.col("was_active"), "returned")
        .when(F.col("active") & (change > 0), "grown")
        .when(F.col("active") & (change < 0), "shrunk")
        .when(F.col("active"), "steady")
        .when(F.col("was_active"), "lost")
        .otherwise("idle")
    )
    return (
        now.unionByName(then).groupBy("unique_id", "launch", "month")
        .agg(*[F.sum(c).alias(c) for c in ("total", "earlier")], *[F.max(c).alias(c) for c in ("active", "was_active")])
        .groupBy("month", kind.alias("kind"))
        .agg(F.count("*").alias("n_series"), F.sum(change).cast("decimal(20,2)").alias("change"))
        .select(cal.month_text("month").alias("month"), "kind", "n_series", "change")
        .orderBy("month", "kind")
    )


def launch_cohorts(readings: DataFrame) -> DataFrame:
    """Series by the month of their first positive reading, followed to the table's last month.

    Each cohort has a row for every month from its own on, also without activity: how many of its series are
    active, and how much activity a series has brought on average so far.  Series that were never active are left out.
    The cohorts' figures have at most one row for each pair of months, so only the first
    aggregate handles many rows.
    """
    months = _series_months(readings).where(F.col("month") >= F.col("launch"))
    figures = months.groupBy("launch", "month").agg(
        F.count_if("active").alias("active_series"), F.sum("total").alias("total"),
        F.count_if(F.col("month") == F.col("launch")).alias("started"),
    )
    grid = figures.where("started > 0").select(
        "launch", F.col("started").alias("cohort_size"),
        F.posexplode(F.sequence("launch", _last_month(readings), F.expr("INTERVAL 1 MONTH"))).alias("month_number", "month"),
    )
    so_far = Window.partitionBy("launch").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        grid.join(figures.drop("started"), ["launch", "month"], "left")
        .withColumn("active_series", F.coalesce("active_series", F.lit(0)))
        .withColumn("_brought", F.sum("total").over(so_far).cast("decimal(28,2)"))
        .select(
            cal.month_text("launch").alias("cohort"), F.col("month_number").cast("long").alias("month_number"), "cohort_size", "active_series",
            pct_of(as_decimal("active_series"), as_decimal("cohort_size")).alias("retention_pct"),
            round_ratio("_brought", as_decimal("cohort_size"), 2).alias("lifetime_avg"),
        )
        .orderBy("cohort", "month_number")
    )


# DuckDB statements stating what the analyses above return (tests compare against them).
_MONTHS_SQL = """
WITH m AS (
  SELECT unique_id, date_trunc('month', ds) AS month, sum(y) AS total, bool_or(y > 0) AS active
  FROM activity_readings GROUP BY 1, 2),
launches AS (SELECT unique_id, min(month) AS launch FROM m WHERE active GROUP BY 1),
months AS (SELECT unnest(generate_series((SELECT min(month) FROM m), (SELECT max(month) FROM m), INTERVAL 1 MONTH)) AS month)
"""

ACTIVITY_BRIDGE_SQL = _MONTHS_SQL + """,
pairs AS (
  SELECT months.month, launch, coalesce(n.total, 0) AS total, coalesce(n.active, false) AS active,
         coalesce(p.total, 0) AS earlier, coalesce(p.active, false) AS was_active
  FROM months CROSS JOIN (SELECT DISTINCT unique_id FROM m) s
  LEFT JOIN m n ON n.unique_id = s.unique_id AND n.month = months.month
  LEFT JOIN m p ON p.unique_id = s.unique_id AND p.month = months.month - INTERVAL 1 MONTH
  LEFT JOIN launches l ON l.unique_id = s.unique_id
  WHERE n.unique_id IS NOT NULL OR p.unique_id IS NOT NULL)
SELECT strftime(month, '%Y-%m') AS month,
       CASE WHEN active AND launch = month THEN 'new' WHEN active AND NOT was_active THEN 'returned'
            WHEN active AND total > earlier THEN 'grown' WHEN active AND total < earlier THEN 'shrunk'
            WHEN active THEN 'steady' WHEN was_active THEN 'lost' ELSE 'idle' END AS kind,
       count(*) AS n_series, sum(total - earlier) AS change
FROM pairs GROUP BY 1, 2 ORDER BY 1, 2
"""

LAUNCH_COHORTS_SQL = _MONTHS_SQL + """,
sizes AS (SELECT launch, count(*) AS cohort_size FROM launches GROUP BY 1),
spans AS (SELECT launch, cohort_size, month FROM sizes JOIN months ON month >= launch),
counted AS (
  SELECT s.launch, s.month, s.cohort_size, count(*) FILTER (WHERE m.active AND m.month = s.month) AS active_series,
         CAST(sum(m.total) * 100 AS HUGEINT) AS brought
  FROM spans s JOIN launches l USING (launch) JOIN m ON m.unique_id = l.unique_id AND m.month BETWEEN s.launch AND s.month
  GROUP BY 1, 2, 3)
SELECT strftime(launch, '%Y-%m') AS cohort, date_diff('month', launch, month) AS month_number, cohort_size, active_series,
       (20000 * active_series + cohort_size) // (2 * cohort_size) / 100.0 AS retention_pct,
       sign(brought) * ((2 * abs(brought) + cohort_size) // (2 * cohort_size)) / 100.0 AS lifetime_avg
FROM counted ORDER BY 1, 2
"""
