"""Merging delivered readings into stored tables, rewriting only what changed.

The readings table is stored by month (see :mod:`tidewatch.sources.store`),
and the daily rollup likewise.  A merge computes the new content of the
months that the winning deliveries touch and replaces exactly those partitions
(see :class:`PartitionedTable`).  Applying the same deliveries again yields the same
table, so a run stopped at any point can simply be repeated.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.functions import calendar as cal
from tidewatch.operators.rollups import series_daily_totals
from tidewatch.sources.arrivals import latest_per_key
from tidewatch.sources.store import BY_MONTH_SCHEMA


DAILY_SCHEMA = T.StructType(
    [
        T.StructField("unique_id", T.LongType(), True),
        T.StructField("day", T.DateType(), True),
        T.StructField("daily_total", T.DecimalType(20, 2), True),
        T.StructField("n_rows", T.LongType(), True),
        T.StructField("month", T.StringType(), True),
    ]
)


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    files, hpath = _file_system(spark, path)
    return files.exists(hpath)


def _rename(spark: SparkSession, path: str, to: str) -> None:
    files, hpath = _file_system(spark, path)
    if not files.rename(hpath, _file_system(spark, to)[1]):
        raise OSError(f"could not rename {path} to {to}")


def source_version(spark: SparkSession, path: str) -> str:
    """A short text that changes when files below ``path`` are added, removed or rewritten; no file is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    seen = files.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("mark")).first()
    return f"{seen['n']}-{(seen['mark'] or 0) % 2**64:016x}"


@dataclass(frozen=True)
class PartitionedTable:
    """A stored table whose partitions are replaced whole, also when a run is stopped half-way.

    New content is first written beside the table and marked as ready by one rename.  Replacing
    partitions deletes the old ones before the new ones are in place, so every read
    first applies what a stopped run left ready.
    """

    spark: SparkSession
    path: str
    schema: T.StructType
    part: str
    staging: str

    @property
    def _ready(self) -> str:
        return os.path.join(self.staging, f"ready-{os.path.basename(self.path)}")

    def finish(self) -> None:
        """Apply what a stopped run left ready; its folder stays, under another name."""
        if path_exists(self.spark, self._ready):
            self._apply()

    def read(self) -> DataFrame:
        """The table's rows; none if nothing was stored yet."""
        self.finish()
        if path_exists(self.spark, self.path):
            return self.spark.read.schema(self.schema).parquet(self.path)
        return self.spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame) -> None:
        """Replace the partitions that ``rows`` has by these rows, which may come from :meth:`read`."""
        fresh = os.path.join(self.staging, f"writing-{uuid.uuid4().hex}")
        rows.select(*self.schema.names).write.partitionBy(self.part).parquet(fresh)
        self.finish()
        _rename(self.spark, fresh, self._ready)
        files, applied = _file_system(self.spark, self._apply())
        files.delete(applied, True)

    def _apply(self) -> str:
        """Put ready content in place; returns the folder that holds it from then on."""
        (
            self.spark.read.schema(self.schema).parquet(self._ready)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.part)
            .parquet(self.path)
        )
        applied = os.path.join(self.staging, f"applied-{uuid.uuid4().hex}")
        _rename(self.spark, self._ready, applied)
        return applied


def readings_by_month(spark: SparkSession, path: str, staging: str) -> PartitionedTable:
    return PartitionedTable(spark, path, BY_MONTH_SCHEMA, "month", staging)


def merge_readings(current: DataFrame, winners: DataFrame) -> DataFrame:
    """Readings after replacing every key that has a winning delivery.

    All rows of a (series, time) key with a winner give way to one row with
    the winner's value; keys without a winner keep their rows, repeats
    included; winners for new keys are added.
    """
    keys = winners.select("unique_id", "ds")
    kept = current.join(keys, ["unique_id", "ds"], "left_anti").select("ds", "y", "unique_id")
    return kept.unionByName(winners.select("ds", "y", "unique_id"))


def upsert_by_month(spark: SparkSession, table_path: str, accepted: DataFrame, staging_root: str) -> DataFrame:
    """Merge accepted deliveries into a readings table stored by month; return the winners applied.

    Only months holding a winning key are read and rewritten; the month list
    joins the stored table on its partition column, so untouched months are
    pruned from the scan.
    """
    winners = latest_per_key(accepted).withColumn("month", cal.month_label("ds"))
    months = winners.select("month").distinct()
    table = readings_by_month(spark, table_path, staging_root)
    touched = table.read().join(F.broadcast(months), "month", "left_semi")
    table.replace(merge_readings(touched, winners).withColumn("month", cal.month_label("ds")))
    return winners


def refresh_daily_rollup(spark: SparkSession, rollup_path: str, readings_path: str, winners: DataFrame,
                         staging_root: str) -> None:
    """Bring a stored daily rollup (partitioned by month) up to date after a merge.

    The series-days touched by winning deliveries are recomputed from the
    merged readings (reading only their months); every other row of those
    months is carried over unchanged, and untouched months are not rewritten.
    """
    touched_days = winners.select("unique_id", cal.day("ds").alias("day")).distinct()
    months = winners.select(cal.month_label("ds").alias("month")).distinct()
    readings = (
        readings_by_month(spark, readings_path, staging_root).read()
        .join(F.broadcast(months), "month", "left_semi")
        .withColumn("day", cal.day("ds"))
        .join(touched_days, ["unique_id", "day"], "left_semi")
        .select("ds", "y", "unique_id")
    )
    fresh = series_daily_totals(readings)
    rollup = PartitionedTable(spark, rollup_path, DAILY_SCHEMA, "month", staging_root)
    stored = rollup.read().join(F.broadcast(months), "month", "left_semi")
    kept = stored.join(touched_days, ["unique_id", "day"], "left_anti")
    updated = kept.select("unique_id", "day", "daily_total", "n_rows").unionByName(fresh).withColumn(
        "month", cal.month_label("day")
    )
    rollup.replace(updated)


def store_daily_rollup(readings: DataFrame, path: str) -> None:
    """Store per-series daily totals partitioned by month."""
    (
        series_daily_totals(readings)
        .withColumn("month", cal.month_label("day"))
        .write.mode("overwrite")
        .partitionBy("month")
        .parquet(path)
    )
