"""Structured Streaming jobs over the delivery feed.

Deliveries land as Parquet files in a folder that is read as a stream.  Each
micro-batch is handled in ``foreachBatch`` and written so that replaying it
gives the same tables:

* appends are de-duplicated against what the target already holds for the
  same partitions (``arrival_id`` for accepted rows and alerts), so a batch
  replayed after a stop, or a redelivered copy arriving in a later batch,
  adds nothing twice;
* updatable tables (per-key winners, hourly totals, per-hour alert counts)
  are recomputed for the partitions a batch touches and replace exactly those
  partitions, and every merge rule is a maximum, which is idempotent.

Progress lives in the stream's checkpoint folder, so a restarted job resumes
with the first unprocessed file.  Nothing depends on file order, so late and
out-of-order deliveries are counted like any other.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.functions import calendar as cal
from tidewatch.functions.numeric import as_decimal, pct_of, round_double
from tidewatch.functions.zscore import moments, z_exceeds, z_value
from tidewatch.plans.merge import PartitionedTable, path_exists
from tidewatch.sources.arrivals import ARRIVALS_SCHEMA, OK, latest_per_key, with_status

ACCEPTED_SCHEMA = T.StructType(
    [
        T.StructField("arrival_id", T.LongType(), True),
        T.StructField("arrived_at", T.TimestampNTZType(), True),
        T.StructField("unique_id", T.LongType(), True),
        T.StructField("ds", T.TimestampNTZType(), True),
        T.StructField("y", T.DecimalType(10, 2), True),
        T.StructField("arrival_day", T.DateType(), True),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("arrival_id", T.LongType(), True),
        T.StructField("arrived_at", T.TimestampNTZType(), True),
        T.StructField("unique_id", T.LongType(), True),
        T.StructField("ds", T.TimestampNTZType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("arrival_day", T.DateType(), True),
    ]
)
WINNER_SCHEMA = T.StructType(
    [
        T.StructField("unique_id", T.LongType(), True),
        T.StructField("ds", T.TimestampNTZType(), True),
        T.StructField("y", T.DecimalType(10, 2), True),
        T.StructField("arrived_at", T.TimestampNTZType(), True),
        T.StructField("arrival_id", T.LongType(), True),
        T.StructField("day", T.DateType(), True),
    ]
)
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("arrival_id", T.LongType(), True),
        T.StructField("unique_id", T.LongType(), True),
        T.StructField("ds", T.TimestampNTZType(), True),
        T.StructField("y", T.DecimalType(10, 2), True),
        T.StructField("z", T.DoubleType(), True),
        T.StructField("day", T.DateType(), True),
    ]
)

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("unique_id", T.LongType(), True),
        T.StructField("hour", T.TimestampNTZType(), True),
        T.StructField("hourly_total", T.DecimalType(20, 2), True),
        T.StructField("n_readings", T.LongType(), True),
        T.StructField("day", T.DateType(), True),
    ]
)
ALERT_KEY_SCHEMA = T.StructType(
    [
        T.StructField("hour", T.TimestampNTZType(), True),
        T.StructField("unique_id", T.LongType(), True),
        T.StructField("z", T.DoubleType(), True),
        T.StructField("day", T.DateType(), True),
    ]
)
SPIKE_HOUR_SCHEMA = T.StructType(
    [
        T.StructField("hour", T.TimestampNTZType(), True),
        T.StructField("series_alerting", T.LongType(), True),
        T.StructField("max_z", T.DoubleType(), True),
        T.StructField("day", T.DateType(), True),
    ]
)


def arrivals_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ARRIVALS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _append_new(batch: DataFrame, path: str, schema: T.StructType, key: str, part: str) -> None:
    """Append rows whose ``key`` is not yet stored in the same ``part`` partitions."""
    spark = batch.sparkSession
    parts = batch.select(part).distinct()
    stored = _read_or_empty(spark, path, schema).join(F.broadcast(parts), part, "left_semi").select(key)
    fresh = batch.join(stored, key, "left_anti").select(*[f.name for f in schema.fields])
    fresh.write.mode("append").partitionBy(part).parquet(path)


def _accepted(batch: DataFrame) -> DataFrame:
    return (
        with_status(batch.dropDuplicates(["arrival_id"]))
        .where(F.col("status") == OK)
        .select("arrival_id", "arrived_at", "unique_id", "ds", "y")
    )


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


class ArrivalTables:
    """Folder layout of the tables kept by the delivery streams."""

    def __init__(self, root: str):
        self.root = root
        self.accepted = os.path.join(root, "accepted")
        self.quarantine = os.path.join(root, "quarantine")
        self.winners = os.path.join(root, "winners")
        self.hourly = os.path.join(root, "hourly_totals")
        self.alerts = os.path.join(root, "alerts")
        self.alert_keys = os.path.join(root, "alert_keys")
        self.spike_hours = os.path.join(root, "spike_hours")
        self.staging = os.path.join(root, "staging")

    def by_day(self, spark: SparkSession, path: str, schema: T.StructType) -> PartitionedTable:
        return PartitionedTable(spark, path, schema, "day", self.staging)

    def checkpoint(self, name: str) -> str:
        return os.path.join(self.root, "checkpoints", name)


def ingest_arrivals(spark: SparkSession, folder: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Validate the delivery stream into an accepted table and a quarantine; return the accepted rows.

    Accepted rows keep one row per ``arrival_id`` across batches and restarts;
    corrections have their own ids and stay separate rows; rejected rows go to
    the quarantine with their status.
    """
    t = ArrivalTables(root)

    def handle(batch: DataFrame, epoch: int) -> None:
        day = cal.day("arrived_at").alias("arrival_day")
        checked = with_status(batch.dropDuplicates(["arrival_id"])).withColumn("arrival_day", day)
        _append_new(checked.where(F.col("status") == OK), t.accepted, ACCEPTED_SCHEMA, "arrival_id", "arrival_day")
        _append_new(checked.where(F.col("status") != OK), t.quarantine, QUARANTINE_SCHEMA, "arrival_id",
                    "arrival_day")

    _run(arrivals_stream(spark, folder, files_per_batch), handle, t.checkpoint("ingest"))
    return _read_or_empty(spark, t.accepted, ACCEPTED_SCHEMA).select("arrival_id", "arrived_at", "unique_id", "ds", "y")


def _hourly_from_winners(winners: DataFrame) -> DataFrame:
    return (
        winners.groupBy("unique_id", cal.hour_start("ds").alias("hour"))
        .agg(F.sum("y").cast("decimal(20,2)").alias("hourly_total"), F.count(F.lit(1)).alias("n_readings"))
        .withColumn("day", cal.day("hour"))
    )


def stream_hourly_totals(spark: SparkSession, folder: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep per-series hourly totals of the winning delivery per (series, time) current.

    Each batch merges its winners into the stored winners of the days it
    touches (latest ``arrived_at``, then largest ``arrival_id``), rewrites those
    days, and recomputes the hourly totals of the same days.
    """
    t = ArrivalTables(root)
    winners, hourly = t.by_day(spark, t.winners, WINNER_SCHEMA), t.by_day(spark, t.hourly, HOURLY_SCHEMA)

    def handle(batch: DataFrame, epoch: int) -> None:
        fresh = latest_per_key(_accepted(batch)).withColumn("day", cal.day("ds"))
        days = fresh.select("day").distinct()
        stored = winners.read().join(F.broadcast(days), "day", "left_semi")
        merged = latest_per_key(stored.unionByName(fresh).select("arrival_id", "arrived_at", "unique_id", "ds", "y"))
        winners.replace(merged.withColumn("day", cal.day("ds")))
        hourly.replace(_hourly_from_winners(winners.read().join(F.broadcast(days), "day", "left_semi")))

    _run(arrivals_stream(spark, folder, files_per_batch), handle, t.checkpoint("hourly"))
    return hourly.read().select("unique_id", "hour", "hourly_total", "n_readings")


def _alerts(batch: DataFrame, stats: DataFrame, threshold: float) -> DataFrame:
    """Accepted rows of a batch whose z-score against the stored history exceeds ``threshold``."""
    return (
        _accepted(batch)
        .join(stats, "unique_id")
        .where(z_exceeds(threshold, one_sided=True))
        .select("arrival_id", "unique_id", "ds", "y", z_value().alias("z"), cal.day("ds").alias("day"))
    )


def stream_alerts(spark: SparkSession, folder: str, root: str, history: DataFrame, threshold: float = 3,
                  files_per_batch: int | None = None) -> DataFrame:
    """Flag delivered readings above ``threshold`` deviations of their series' stored history.

    The history's per-series moments are computed once and joined to every
    batch (a stream-static join); series without history never alert.  Each
    alert is stored once per ``arrival_id`` across batches and restarts.
    """
    t = ArrivalTables(root)
    stats = moments(history).cache()

    def handle(batch: DataFrame, epoch: int) -> None:
        _append_new(_alerts(batch, stats, threshold), t.alerts, ALERT_SCHEMA, "arrival_id", "day")

    _run(arrivals_stream(spark, folder, files_per_batch), handle, t.checkpoint("alerts"))
    stats.unpersist()
    return _read_or_empty(spark, t.alerts, ALERT_SCHEMA).select(
        "arrival_id", "unique_id", "ds", "y", round_double("z", 2).alias("z_score")
    )


def stream_spike_watch(spark: SparkSession, folder: str, root: str, history: DataFrame, threshold: float = 3,
                       files_per_batch: int | None = None) -> DataFrame:
    """Per hour: how many series alert together, their share of all series and the strongest z.

    Alerts are kept as one row per (hour, series) with the largest z, merged
    by maximum into the days a batch touches; the per-hour counts of those
    days are then recomputed and replace their partitions.
    """
    t = ArrivalTables(root)
    stats = moments(history).cache()
    alert_keys = t.by_day(spark, t.alert_keys, ALERT_KEY_SCHEMA)
    spike_hours = t.by_day(spark, t.spike_hours, SPIKE_HOUR_SCHEMA)
    total_series = history.agg(F.count_distinct("unique_id")).scalar()

    def handle(batch: DataFrame, epoch: int) -> None:
        alerts = _alerts(batch, stats, threshold).select(
            cal.hour_start("ds").alias("hour"), "unique_id", "z", "day"
        )
        days = alerts.select("day").distinct()
        stored = alert_keys.read().join(F.broadcast(days), "day", "left_semi")
        keys = (
            stored.unionByName(alerts)
            .groupBy("hour", "unique_id")
            .agg(F.max("z").alias("z"))
            .withColumn("day", cal.day("hour"))
        )
        alert_keys.replace(keys)
        current = alert_keys.read().join(F.broadcast(days), "day", "left_semi")
        spike_hours.replace(current.groupBy("hour").agg(
            F.count(F.lit(1)).alias("series_alerting"), F.max("z").alias("max_z")
        ).withColumn("day", cal.day("hour")))

    _run(arrivals_stream(spark, folder, files_per_batch), handle, t.checkpoint("spikes"))
    stats.unpersist()
    return spike_hours.read().select(
        "hour",
        "series_alerting",
        pct_of(as_decimal("series_alerting"), as_decimal(total_series)).alias("share_pct"),
        round_double("max_z", 2).alias("max_z"),
    )
