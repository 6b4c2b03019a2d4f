"""Places of rows in an order over a whole table, found from the totals of sorted ranges.

Ranges are sorted each on its own.  A range's total gives the offset of the next, so no
task sees more than one range, and only one row for each is brought together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.stored import stored


def _with_offsets(ranged: DataFrame, part: Column, value: Column) -> DataFrame:
    """``ranged`` with ``_before``: the sum of ``value`` over all earlier parts."""
    totals = ranged.groupBy(part.alias("part")).agg(F.sum(value).alias("total")).collect()
    before, offsets = 0, []
    for row in sorted(totals, key=lambda row: row["part"]):
        offsets.append((row["part"], before))
        before += row["total"]
    table = ranged.sparkSession.createDataFrame(offsets, "_part long, _before long")
    return ranged.join(F.broadcast(table), part == F.col("_part")).drop("_part")


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``number``: their place in this order over the whole table, from 1."""
    position = F.monotonically_increasing_id()  # the partition's number times 2**33, and the row's place in it
    ranged = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", position))
    placed = _with_offsets(ranged, F.shiftright("_at", 33), F.lit(1))
    return placed.select(*rows.columns, (F.col("_before") + F.col("_at").bitwiseAND(F.lit(2**33 - 1)) + 1).alias("number"))


def running_totals(rows: DataFrame, value: str, *order: str) -> DataFrame:
    """``rows`` with ``before``: the sum of ``value`` over all rows that come earlier in this order."""
    ranged = stored(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id().cast("long")))
    earlier = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = _with_offsets(ranged, F.col("_range"), F.col(value)).withColumn("_inside", F.coalesce(F.sum(value).over(earlier), F.lit(0)))
    return placed.select(*rows.columns, (F.col("_before") + F.col("_inside")).alias("before"))
