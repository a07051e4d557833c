"""Builders for small hand-made cell tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlake.contract import Table


def cells(spark: SparkSession, table: Table, rows: list[dict], file_id: int = 1, source: str | None = None) -> DataFrame:
    """Full-width records: every header cell blank unless given; lineage added.

    A row may set ``field_count`` (cells past it become NULL) and ``record_no``.
    """
    names = table.cell_names
    source = source or f"/landing/drop-1/{table.kind}_2020.csv"
    out = []
    for i, row in enumerate(rows, start=1):
        width = row.get("field_count", table.width)
        values = [row.get(n, "") if pos < width else None for pos, n in enumerate(names)]
        out.append((row.get("file_id", file_id), row.get("source_file", source), row.get("record_no", i), width, *values, None))
    schema = "file_id bigint, source_file string, record_no bigint, field_count bigint, " + ", ".join(
        f"{n} string" for n in names
    ) + ", overflow_cells string"
    return spark.createDataFrame(out, schema)


def joins(df: DataFrame) -> dict[str, int]:
    """How many joins of each kind the plan of a frame has."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return {kind: plan.count(kind) for kind in ("BroadcastHashJoin", "SortMergeJoin")}
