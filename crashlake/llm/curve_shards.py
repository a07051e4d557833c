"""Deal rows into shards along a Hilbert curve through their metadata.

Several columns are quantised into cells of near equal shares of the rows, and
each row gets the place of its cell on the curve. Neighbours on the curve are
close in every dimension. Runs of equal numbers of rows therefore cover small
ranges of each column, and readers that filter on any of them can skip most
shards by their minimum and maximum.

NULL values go before all others. Rows with equal values and keys keep an
order that is fixed once, when the sorted rows are stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlake.llm.files import stored
from crashlake.session import ship_library

#: Cells on each axis, as a power of two.
AXIS_BITS = 6
#: Stated accuracy of the cell borders, as a share of the rows: 1 / this.
BORDER_ACCURACY = 10_000


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of cell numbers below ``2 ** bits``.

    The curve turns and mirrors itself in each sub-cube. Undoing this from the
    largest cube to the smallest, and then Gray-coding, leaves bits that only
    have to be interleaved.
    """
    x = cells.T.astype(np.int64).copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        high, low = 1 << level, (1 << level) - 1
        for axis in range(n):
            mirrored = (x[axis] & high) != 0
            swapped = np.where(mirrored, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(mirrored, low, swapped)
            x[axis] ^= swapped
    for axis in range(1, n):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[n - 1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(n):
            index = index << 1 | (x[axis] >> level & 1)
    return index


def _number(rows: DataFrame, column: str) -> Column:
    """A number in the order of the column's values; texts count by their first seven bytes."""
    if rows.schema[column].dataType.typeName() == "string":
        head = F.substring(F.rpad(F.hex(F.col(column)), 14, "0"), 1, 14)
        return F.conv(head, 16, 10).cast("double")
    return F.col(column).cast("double")


def shard_by_curve(rows: DataFrame, dimensions: list[str], key: str, n_shards: int, bits: int = AXIS_BITS) -> DataFrame:
    """Every row with ``shard``, and ``slot``, its place in the shard from 0.

    Shards' numbers of rows differ by one at most. ``rows`` should hold only
    what the result needs: it is sorted as a whole.
    """
    ship_library(rows.sparkSession)
    numbers = [_number(rows, c).alias(f"_{i}") for i, c in enumerate(dimensions)]
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    borders = rows.select(*numbers).agg(
        *(F.percentile_approx(f"_{i}", shares, BORDER_ACCURACY).alias(f"_{i}") for i in range(len(dimensions)))
    )
    names = rows.columns
    cuts = [np.unique(np.array(found or [], np.float64)) for found in borders.first()]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [
                np.searchsorted(cut, batch.column(f"_{i}").fill_null(-np.inf).to_numpy(zero_copy_only=False), side="right")
                for i, cut in enumerate(cuts)
            ]
            index = pa.array(hilbert_index(np.column_stack(cells), bits))
            yield pa.record_batch([*(batch.column(c) for c in names), index], names=[*names, "_curve"])

    placed = rows.select("*", *numbers).mapInArrow(place, rows.select("*").schema.add("_curve", "long"))
    # A row's id holds the number of its sorted part and its place in it.
    ordered = stored(placed, "curve-places").repartitionByRange("_curve", key).sortWithinPartitions("_curve", key)
    numbered = ordered.withColumn("_id", F.monotonically_increasing_id()).drop("_curve")
    kept = stored(
        numbered.withColumns({"_part": F.shiftright("_id", 33), "_place": F.col("_id").bitwiseAND((1 << 33) - 1)}).drop("_id"),
        "curve-order",
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    parts = kept.groupBy("_part").agg(F.count("*").alias("_n"))
    starts = parts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    total = kept.count()
    rank = F.col("_start") + F.col("_place")
    # The first shards take one row more where the rows don't divide evenly.
    size, extra = divmod(total, n_shards)
    in_larger = rank < extra * (size + 1)
    rest = rank - extra * (size + 1)
    shard = F.when(in_larger, F.floor(rank / (size + 1))).otherwise(extra + F.floor(rest / max(size, 1)))
    slot = F.when(in_larger, rank % (size + 1)).otherwise(rest % max(size, 1))
    return (
        kept.join(F.broadcast(starts), "_part")
        .withColumns({"shard": shard.cast("int"), "slot": slot.cast("long")})
        .select(*names, "shard", "slot")
    )
