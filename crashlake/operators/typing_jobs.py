"""Typing jobs: one rule applied to chosen columns of a whole table.

These expose each cell rule as a table-wide job so a data team can inspect
exactly what a rule does to every cell: long results (one row per record and
column) for the typed rules, wide results for the datetime split, the clock
normalization and the time resolution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.functions.cells import RULE_TYPES, CellSpec, ident, strip_sql, type_cells

KEYS = ["file_id", "record_no"]


def clean_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Strip outer whitespace; blank becomes NULL. Case, inner spaces and zeros stay."""
    return df.selectExpr(*KEYS, *[f"{strip_sql(ident(c))} AS {ident(c)}" for c in cols])


def _long(df: DataFrame, cols: Sequence[str], rule: str) -> DataFrame:
    typed = type_cells(df, KEYS, [CellSpec(c, rule, (c,)) for c in cols])
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(c).cast(RULE_TYPES[rule]).alias("value"),
            F.col(f"{c}__err").alias("error"),
        )
        for c in cols
    ]
    return typed.select(*KEYS, F.inline(F.array(*entries)))


def type_integers(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return _long(df, cols, "int")


def type_reals(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return _long(df, cols, "real")


def type_booleans(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return _long(df, cols, "bool")


def type_datetimes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return _long(df, cols, "datetime")


def split_datetimes(df: DataFrame, pairs: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Each (cell, date column, time column): calendar date and 'HH:MM:SS' time.

    ``error`` is 'not_a_datetime' when any listed cell is non-blank and fails.
    """
    specs = []
    for cell, date_name, time_name in pairs:
        specs += [CellSpec(date_name, "date", (cell,)), CellSpec(time_name, "time", (cell,))]
    typed = type_cells(df, KEYS, specs)
    errors = [F.col(f"{date_name}__err") for _, date_name, _ in pairs]
    return typed.select(
        *KEYS,
        *[c for _, d, t in pairs for c in (d, t)],
        F.coalesce(*errors).alias("error"),
    )


def normalize_clock_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    typed = type_cells(df, KEYS, [CellSpec(c, "clock", (c,)) for c in cols])
    return typed.select(*KEYS, *cols)


def resolve_time_of_day(df: DataFrame, triples: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Each (datetime cell, clock cell, name): clock, merged time and resolved time."""
    specs = []
    for dt_cell, clock_cell, name in triples:
        specs += [
            CellSpec(f"{name}_description", "clock", (clock_cell,)),
            CellSpec(f"{name}_merged", "time", (dt_cell,)),
            CellSpec(name, "resolved", (dt_cell, clock_cell)),
        ]
    typed = type_cells(df, KEYS, specs)
    return typed.select(
        *KEYS, *[c for _, _, n in triples for c in (f"{n}_description", f"{n}_merged", n)]
    )
