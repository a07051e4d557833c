"""What changed in the source: between versions of a report, and from one file year to the next."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.operators.analysis import PREFERENCE
from crashlake.operators.ordered import in_order, with_last
from crashlake.plans.build import LINEAGE
from crashlake.session import stored
from crashlake.sources.manifest import name_year


def report_revisions(crashes: DataFrame) -> DataFrame:
    """One row per crash record and column that differs from the version before it."""
    columns = [c for c in crashes.columns if c not in (*LINEAGE, "collision_id")]
    # Most crashes have a single record, which has nothing to be compared with.
    repeated = crashes.groupBy("collision_id").agg(F.count("*").alias("n")).where("n > 1").select("collision_id")
    versions = crashes.join(repeated, "collision_id", "left_semi").drop("source_file")
    ordered = in_order(versions, "collision_id", *PREFERENCE)
    rows = with_last(ordered, "old", F.struct("collision_id", "file_id", "record_no", *columns))
    changes = F.array(
        *(
            F.when(
                ~F.col(c).eqNullSafe(F.col(f"old.{c}")),
                F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").cast("string").alias("old_value"), F.col(c).cast("string").alias("new_value")),
            )
            for c in columns
        )
    )
    return rows.where("old.collision_id = collision_id").select(
        "collision_id",
        "file_id",
        "record_no",
        F.col("old.file_id").alias("previous_file_id"),
        F.col("old.record_no").alias("previous_record_no"),
        F.inline(F.array_compact(changes)),
    )


def value_shifts(tables: dict[str, DataFrame]) -> DataFrame:
    """For each text column and file year, how far its mix of values moved from the year before.

    Each table comes with its lineage. Values are counted per year once. Each
    count then serves its own year and, as the past, the next one.
    """
    counted = []
    for name, rows in tables.items():
        texts = [f.name for f in rows.schema if f.dataType.typeName() == "string" and f.name not in LINEAGE]
        cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in texts))
        # The year is found before a row becomes one for each of its columns.
        dated = rows.select(name_year(F.col("source_file")).cast("int").alias("year"), *texts).where("year IS NOT NULL")
        counts = dated.select("year", F.inline(cells)).groupBy("column_name", "year", "value").agg(F.count("*").alias("n"))
        counted.append(counts.select(F.lit(name).alias("table_name"), "column_name", "year", "value", "n"))
    counts = stored(reduce(DataFrame.union, counted), "value-counts")

    uses = F.array(
        F.struct(F.col("year").alias("year"), F.col("n").alias("now"), F.lit(0).cast("long").alias("past")),
        F.struct((F.col("year") + 1).alias("year"), F.lit(0).cast("long").alias("now"), F.col("n").alias("past")),
    )
    keys = ["table_name", "column_name", "year"]
    pairs = counts.select("table_name", "column_name", "value", F.inline(uses)).groupBy(*keys, "value").agg(
        F.sum("now").alias("now"), F.sum("past").alias("past")
    )
    # One row for each column and year that has a year before it.
    totals = pairs.groupBy(*keys).agg(F.sum("now").alias("rows"), F.sum("past").alias("rows_before")).where("rows > 0 AND rows_before > 0")
    change = F.abs(F.col("now") / F.col("rows") - F.col("past") / F.col("rows_before"))
    return pairs.join(F.broadcast(totals), keys).groupBy(*keys, "rows").agg(
        F.count_if(F.col("past") == 0).alias("new_values"),
        F.sum(F.when(F.col("past") == 0, F.col("now")).otherwise(0)).alias("new_value_rows"),
        F.count_if(F.col("now") == 0).alias("lost_values"),
        (F.sum(change) / 2).alias("shift"),
    )
