"""Applying a column contract to raw records.

``apply_contract`` renames, reorders and types a table's cells and attaches
the row's first error. ``verdicts`` adds the table-level checks (record
width, blank key) and, for party records, the two inline vehicle groups, so
that every later job (typed tables, rejects, load reports, gates) reads one
frame per kind and agrees on which rows are in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from crashlake.contract import PARTIES, VEHICLE_GROUP, VEHICLE_GROUPS, Column, Table, cell_name
from crashlake.functions.cells import EMPTY_KEY, CellSpec, barrier, ident, type_cells

ERROR_STRUCT = "struct<column_name:string,reason:string,raw_value:string>"
LINEAGE = ("file_id", "source_file", "record_no", "field_count")
#: Records that one task types at most, about.
TASK_RECORDS = 100_000
#: Rules that take every cell.
LENIENT = ("text", "clock", "resolved")


def spread_for_typing(df: DataFrame, key: Sequence[str] = ("file_id", "record_no")) -> DataFrame:
    """Spread records over every core before the CPU-heavy typing.

    A Parquet scan makes its tasks by the bytes of the files, which are few
    for many records, so its tasks would be few and long, and the last ones
    would run while other cores idle. When the scan has fewer partitions than
    twice the cores, or than one for every ``TASK_RECORDS`` records, records
    are hash-partitioned by their lineage key (deterministic, so a retried
    task rebuilds the same partition) into that many. A scan that is already
    wide enough is left as it is, with no shuffle, and so is a stream, whose
    micro-batches are split by the file source.
    """
    if df.isStreaming:
        return df
    wanted = max(2 * df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // TASK_RECORDS))
    if df.rdd.getNumPartitions() >= wanted:
        return df
    return df.repartition(wanted, *key)


def specs_of(columns: Sequence[Column]) -> list[CellSpec]:
    return [CellSpec(c.name, c.rule, c.cells) for c in columns]


def error_struct_sql(name: str, reason: str, raw: str) -> str:
    return f"named_struct('column_name', '{name}', 'reason', {reason}, 'raw_value', {raw})"


def first_error_sql(names: Sequence[str], key: Sequence[str] = (), prefix: str = "") -> str:
    """The first failing column of a typed frame, as (column_name, reason, raw_value).

    A blank key counts ('empty_key') only when no earlier column failed.
    ``prefix`` maps an output name to the typed frame's column name.
    """
    branches = []
    for name in names:
        col = prefix + name
        err, raw = ident(f"{col}__err"), ident(f"{col}__raw")
        branches.append(f"WHEN {err} IS NOT NULL THEN {error_struct_sql(name, err, raw)}")
        if name in key:
            branches.append(
                f"WHEN {ident(col)} IS NULL THEN {error_struct_sql(name, repr(EMPTY_KEY), raw)}"
            )
    return f"CASE {' '.join(branches)} ELSE CAST(NULL AS {ERROR_STRUCT}) END"


def row_error_sql(err: str) -> str:
    return f"CASE WHEN {err} IS NOT NULL THEN concat({err}.column_name, ': ', {err}.reason) END"


def apply_contract(
    df: DataFrame, columns: Sequence[Column], keep: Sequence[str] = ("file_id", "record_no")
) -> DataFrame:
    """Rename and type cells by a contract; row_error names the first failing column."""
    df = spread_for_typing(df)
    typed = type_cells(df, keep, specs_of(columns))
    names = [c.name for c in columns]
    first = barrier(typed.selectExpr(*map(ident, keep), *map(ident, names), f"{first_error_sql(names)} AS _err"))
    return first.selectExpr(*map(ident, keep), *map(ident, names), f"{row_error_sql('_err')} AS row_error")


def _group_name(n: int, field: str) -> str:
    return f"v{n}_{field}"


def vehicle_specs() -> list[CellSpec]:
    return [
        CellSpec(_group_name(n, field), rule, (cell_name(header.format(n=n)),))
        for n in VEHICLE_GROUPS
        for field, rule, header in VEHICLE_GROUP
    ]


def vehicle_group_sql(n: int) -> str:
    """One typed vehicle group, with has_content and its first bad cell."""
    names = [f for f, _, _ in VEHICLE_GROUP]
    fields = ", ".join(f"'{f}', {ident(_group_name(n, f))}" for f in names)
    present = " OR ".join(f"{ident(_group_name(n, f) + '__raw')} != ''" for f in names)
    err = first_error_sql(names, prefix=f"v{n}_")
    return (
        f"named_struct('vehicle_number', CAST({n} AS bigint), {fields}, "
        f"'has_content', coalesce({present}, false), 'error', {err})"
    )


def verdicts(cells: DataFrame, table: Table, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per raw record of a kind, typed, with its verdict.

    ``status`` is 'ragged' when the record's width differs from the header,
    'row' when a cell fails to type or the key is blank, else 'ok'. Ragged
    records are never typed. For party records ``vehicles`` holds both
    typed groups and ``vehicle_error`` the first bad group cell (group 1
    first) of an accepted party.

    With ``columns``, only those of the table's columns are returned. The
    verdict stays the same: cells that can be wrong are typed all the same.
    """
    is_party = table is PARTIES
    returned = [c for c in table.column_names if columns is None or c in columns]
    judged = [c for c in table.columns if c.name in returned or c.name in table.key or c.rule not in LENIENT]
    specs = specs_of(judged) + (vehicle_specs() if is_party else [])
    marked = spread_for_typing(cells).selectExpr(
        "file_id", "source_file", "record_no", "CAST(field_count AS bigint) AS field_count",
        f"field_count != {table.width} AS _ragged",
        *[ident(c) for c in sorted({c for s in specs for c in s.cells})],
    )
    typed = type_cells(marked, [*LINEAGE, "_ragged"], specs)
    exprs = [
        *map(ident, LINEAGE),
        "_ragged",
        f"CASE WHEN NOT _ragged THEN {first_error_sql([c.name for c in judged], table.key)} END AS error",
        *[f"CASE WHEN NOT _ragged THEN {ident(c)} END AS {ident(c)}" for c in returned],
    ]
    if is_party:
        groups = ", ".join(vehicle_group_sql(n) for n in VEHICLE_GROUPS)
        exprs.append(f"CASE WHEN NOT _ragged THEN array({groups}) END AS vehicles")
    out = barrier(typed.selectExpr(*exprs))
    status = "CASE WHEN _ragged THEN 'ragged' WHEN error IS NOT NULL THEN 'row' ELSE 'ok' END AS status"
    rest = [c for c in out.columns if c != "_ragged"]
    if is_party:
        first_bad = " ".join(
            f"WHEN vehicles[{i}].error IS NOT NULL THEN "
            f"named_struct('vehicle_number', CAST({n} AS bigint), 'error', vehicles[{i}].error)"
            for i, n in enumerate(VEHICLE_GROUPS)
        )
        vehicle_error = (
            f"CASE WHEN NOT _ragged AND error IS NULL THEN CASE {first_bad} END END AS vehicle_error"
        )
        return barrier(out.selectExpr(*map(ident, rest), status, vehicle_error))
    return barrier(out.selectExpr(*map(ident, rest), status))
