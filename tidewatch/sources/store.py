"""Stored layouts of the readings table and of rollups.

* By month: Parquet partitioned by ``month`` (``yyyy-MM``); a time-range read
  touches only its months (partition pruning) and row groups (``ds`` min/max).
* By series: a bucketed table (hash of ``unique_id``), each file sorted by
  ``unique_id, ds``.  Spark knows the bucketing, so joins and windows keyed by
  series read it without a shuffle.

Writes replace the whole target, so a rerun after a failure leaves no
partial or doubled data behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.functions import calendar as cal
from tidewatch.sources.readings import READINGS_SCHEMA

BY_MONTH_SCHEMA = T.StructType(list(READINGS_SCHEMA.fields) + [T.StructField("month", T.StringType(), True)])


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a DataFrame as Parquet, replacing whatever was stored at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def store_readings_by_month(readings: DataFrame, path: str) -> DataFrame:
    """Store readings partitioned by calendar month and return the stored table.

    Rows are clustered by month before the write so each month's files come
    from few tasks, and sorted by series and time within a file so row-group
    statistics on ``unique_id`` and ``ds`` stay selective.
    """
    spark = readings.sparkSession
    staged = (
        readings.select("ds", "y", "unique_id", cal.month_label("ds").alias("month"))
        .repartitionByRange("month", "unique_id", "ds")
        .sortWithinPartitions("month", "unique_id", "ds")
    )
    write_table(staged, path, ["month"])
    return read_by_month(spark, path)


def read_by_month(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BY_MONTH_SCHEMA).parquet(path).select("ds", "y", "unique_id", "month")


def store_readings_by_series(readings: DataFrame, path: str, table: str, buckets: int | None = None) -> DataFrame:
    """Store readings bucketed by series and sorted by series and time; return the stored table.

    The write is range-partitioned on (series, time) first: every task then
    holds a contiguous slice of series, writes few bucket files, and a series
    too large for one task is split by time across several files of its
    bucket instead of landing on one writer.
    """
    spark = readings.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        readings.select("ds", "y", "unique_id")
        .repartitionByRange("unique_id", "ds")
        .write.mode("overwrite")
        .format("parquet")
        .option("path", path)
        .bucketBy(n, "unique_id")
        .sortBy("unique_id", "ds")
        .saveAsTable(table)
    )
    return spark.table(table).select("ds", "y", "unique_id")


def store_rollup(df: DataFrame, path: str) -> DataFrame:
    """Store a rollup as a Parquet table and return it read back from storage."""
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def month_slice(stored: DataFrame, month: str) -> DataFrame:
    """Rows of one month from a table stored by month (a partition-pruned read)."""
    return stored.where(F.col("month") == month)
