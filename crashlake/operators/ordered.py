"""Rows that look back along one order of a whole table.

A window over a key sends all rows of the key to one task. Here the table is
sorted across tasks in parts of about equal size instead, whatever its keys,
and each part learns from one row for each earlier part what came before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlake.session import stored

_ROW_BITS = 33  # of the ids that Spark gives to rows: the row's place in its partition


def in_order(rows: DataFrame, *order: str) -> DataFrame:
    """The rows with ``_place``, their place in the order from 0, and ``_part``, the part they lie in."""
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id())
    kept = stored(placed, "ordered").withColumn("_part", F.shiftright("_id", _ROW_BITS))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = kept.groupBy("_part").agg(F.count("*").alias("_rows"))
    starts = sizes.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_id").bitwiseAND((1 << _ROW_BITS) - 1)
    return kept.join(F.broadcast(starts), "_part").withColumn("_place", place).drop("_id", "_start")


def with_last(rows: DataFrame, name: str, value: Column, current: bool = False) -> DataFrame:
    """Rows of ``in_order`` with the last value before each that isn't NULL, the row's own included if ``current``."""
    valued = rows.withColumn("_value", value)
    within = Window.partitionBy("_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0 if current else -1)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ends = valued.groupBy("_part").agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), F.col("_place"))).alias("_end"))
    before = ends.select("_part", F.last("_end", ignorenulls=True).over(earlier).alias("_before"))
    found = valued.withColumn(name, F.last("_value", ignorenulls=True).over(within)).join(F.broadcast(before), "_part")
    return found.withColumn(name, F.coalesce(name, "_before")).drop("_value", "_before")
