"""Connected components of links between rows, without bringing the links together in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.stored import stored


def component_labels(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id``, the smallest id reachable, for every id linked to another in ``links`` (a, b).

    Every round hangs each id's larger neighbours below the smallest of them, then its
    smaller ones, which keeps components whole and shortens them until only stars are
    left.  The smallest neighbours are stored before they are joined, so that a very
    frequent id's links can be split over tasks.
    """
    edges = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    ).distinct())
    before = None
    while (state := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()) != before:
        before = state
        both = edges.union(edges.select("low", "high"))
        smallest = stored(both.groupBy("high").agg(F.min("low").alias("root")))
        larger = stored(both.where("low > high").join(smallest, "high").select(
            F.col("low").alias("high"), F.least("high", "root").alias("low")
        ).distinct())
        roots = stored(larger.groupBy("high").agg(F.min("low").alias("root")))
        smaller = larger.join(roots, "high").where("low <> root").select(F.col("low").alias("high"), F.col("root").alias("low"))
        edges = stored(smaller.union(roots.select("high", F.col("root").alias("low"))).distinct())
    members = edges.select(F.col("high").alias("id"), F.col("low").alias("component_id"))
    return members.union(members.select(F.col("component_id").alias("id"), "component_id").distinct())
