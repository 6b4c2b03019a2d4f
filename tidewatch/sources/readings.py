"""The readings table: schema, loading and conforming.

A readings table holds ``ds`` (hour of the reading, ``timestamp_ntz``), ``y``
(activity, ``decimal(10,2)``) and ``unique_id`` (series id, ``bigint``).  No
column may be NULL; rows may repeat and a series may have several readings at
one time.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("ds", T.TimestampNTZType(), False),
        T.StructField("y", T.DecimalType(10, 2), False),
        T.StructField("unique_id", T.LongType(), False),
    ]
)

READINGS_TABLE = "activity_readings"


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Read a readings Parquet dataset, keeping only the three reading columns.

    Projection happens before any other work, so the scan reads just these
    columns and later filters on ``ds`` or ``unique_id`` reach the Parquet
    reader as pushed filters.
    """
    return spark.read.parquet(path).select("ds", "y", "unique_id")


def readings_path(data_dir: str, table: str = READINGS_TABLE) -> str:
    """Path of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(readings_path(data_dir, table))


def _conformed(df: DataFrame, id_col: str, time_col: str, value_col: str) -> list[Column]:
    """The three reading columns of any table; each is NULL where its value can't be converted."""
    series = F.col(id_col).try_cast("long")
    if isinstance(df.schema[id_col].dataType, (T.FractionalType, T.DecimalType)):
        series = F.when(F.col(id_col) == series, series)  # no part of an id may be cut off
    # A double's text has the digits it was written with, so it is rounded as written.
    return [
        F.col(time_col).try_cast("timestamp_ntz").alias("ds"),
        F.col(value_col).cast("string").try_cast("decimal(10,2)").alias("y"),
        series.alias("unique_id"),
    ]


def conform_readings(df: DataFrame, id_col: str = "unique_id", time_col: str = "ds", value_col: str = "y") -> tuple[DataFrame, DataFrame]:
    """A table with other column names and types, split into readings and the rows that aren't any.

    Values are rounded half away from zero to 2 places.  A row is rejected when its id, time or value is NULL or can't be converted, or when the
    rounded value needs more than 8 digits before the point; NaN and infinities are such values.  Rejected
    rows keep all columns of ``df`` and nothing else, so mended ones can be conformed like any others.
    """
    columns = _conformed(df, id_col, time_col, value_col)
    fits = reduce(lambda one, other: one & other, [column.isNotNull() for column in columns])
    return df.where(fits).select(*columns), df.where(~fits)
