"""Delivered readings: conforming an incremental feed to the readings schema.

Deliveries are at-least-once (a redelivered row is an identical copy with the
same ``arrival_id``), may carry corrections (a later arrival for the same
series and time), arrive late, and carry ``y`` as a double that may be NULL,
NaN, infinite or beyond ``decimal(10,2)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ARRIVALS_SCHEMA = T.StructType(
    [
        T.StructField("arrival_id", T.LongType(), True),
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("arrived_at", T.TimestampNTZType(), True),
        T.StructField("unique_id", T.LongType(), True),
        T.StructField("ds", T.TimestampNTZType(), True),
        T.StructField("y", T.DoubleType(), True),
    ]
)

OK = "ok"


def arrival_status(y: Column | str = "y") -> Column:
    """``null_y``, ``nan_y``, ``out_of_range`` (|y rounded to cents| >= 1e8, infinities too) or ``ok``."""
    v = F.col(y) if isinstance(y, str) else y
    return (
        F.when(v.isNull(), F.lit("null_y"))
        .when(F.isnan(v), F.lit("nan_y"))
        .when(F.abs(v) >= F.lit(1e9), F.lit("out_of_range"))
        .when(F.abs(F.round(v, 2)) >= F.lit(1e8), F.lit("out_of_range"))
        .otherwise(F.lit(OK))
    )


def conform_arrival_value(y: Column | str = "y") -> Column:
    """The reading value in cents as ``decimal(10,2)``, NULL unless the status is ``ok``."""
    v = F.col(y) if isinstance(y, str) else y
    return F.when(arrival_status(v) == OK, F.round(v, 2).cast("decimal(10,2)"))


def with_status(arrivals: DataFrame) -> DataFrame:
    """Each arrival with ``status`` and ``y`` conformed (no deduplication)."""
    return arrivals.select(
        "arrival_id",
        "arrived_at",
        "unique_id",
        "ds",
        conform_arrival_value("y").alias("y"),
        arrival_status("y").alias("status"),
    )


def validate_arrivals(arrivals: DataFrame) -> DataFrame:
    """One row per distinct ``arrival_id`` with conformed ``y`` and its ``status``.

    Redelivered copies are identical, so any one row per ``arrival_id`` is
    kept; the deduplication is a hash shuffle on ``arrival_id``, which is
    spread evenly whatever the series mix.
    """
    return (
        with_status(arrivals.dropDuplicates(["arrival_id"]))
        .select("arrival_id", "unique_id", "ds", "y", "status")
    )


def valid_arrivals(arrivals: DataFrame) -> DataFrame:
    """Accepted deliveries: ``arrival_id, arrived_at, unique_id, ds, y`` with status ``ok``."""
    return (
        with_status(arrivals.dropDuplicates(["arrival_id"]))
        .where(F.col("status") == OK)
        .select("arrival_id", "arrived_at", "unique_id", "ds", "y")
    )


def latest_per_key(accepted: DataFrame) -> DataFrame:
    """The winning delivery per (series, time): latest ``arrived_at``, then largest ``arrival_id``.

    A grouped ``max`` over a struct ordered (arrived_at, arrival_id), which
    combines map-side, rather than a window that sorts each key's rows.
    """
    best = F.max(F.struct("arrived_at", "arrival_id", "y")).alias("_w")
    return accepted.groupBy("unique_id", "ds").agg(best).select(
        "unique_id",
        "ds",
        F.col("_w.y").alias("y"),
        F.col("_w.arrived_at").alias("arrived_at"),
        F.col("_w.arrival_id").alias("arrival_id"),
    )
