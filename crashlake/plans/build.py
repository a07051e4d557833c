"""Building the published tables from typed records.

Each builder takes the verdict frame of its kind (``plans.typing.verdicts``)
and keeps the accepted rows with their lineage. Vehicles come from the two
inline groups of accepted party records whose groups typed cleanly, then
pass through the make and colour dictionaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.contract import CRASHES, PARTIES, PEOPLE, VEHICLE_GROUP, VEHICLES, Table
from crashlake.functions.dictionary import standardize_colors, standardize_makes
from crashlake.plans.typing import verdicts

LINEAGE = ["file_id", "source_file", "record_no"]
VEHICLE_FIELDS = [name for name, _, _ in VEHICLE_GROUP]


def accepted(verdict: DataFrame, table: Table, lineage: bool = True) -> DataFrame:
    """Rows that passed every check, with lineage and those of the table's columns that the verdicts hold."""
    held = set(verdict.columns)
    cols = (LINEAGE if lineage else []) + [c for c in table.column_names if c in held]
    return verdict.where(F.col("status") == "ok").select(*cols)


def build_crashes(cells: DataFrame) -> DataFrame:
    return accepted(verdicts(cells, CRASHES), CRASHES)


def build_parties(cells: DataFrame) -> DataFrame:
    return accepted(verdicts(cells, PARTIES), PARTIES)


def build_people(cells: DataFrame) -> DataFrame:
    return accepted(verdicts(cells, PEOPLE), PEOPLE)


def type_vehicle_groups(party_verdicts: DataFrame) -> DataFrame:
    """Both typed vehicle groups of every full-width party record."""
    groups = party_verdicts.where(F.col("status") != "ragged").select(
        "file_id", "record_no", F.inline("vehicles")
    )
    return groups.select(
        "file_id",
        "record_no",
        "vehicle_number",
        *VEHICLE_FIELDS,
        "has_content",
        F.when(
            F.col("error").isNotNull(),
            F.concat(F.col("error.column_name"), F.lit(": "), F.col("error.reason")),
        ).alias("group_error"),
    )


def unpivot_vehicles(party_verdicts: DataFrame, lineage: bool = False) -> DataFrame:
    """Zero to two vehicle rows per accepted party whose groups typed cleanly.

    A group becomes a row when any of its cells is non-blank, so vehicle 2
    can exist without vehicle 1.
    """
    ok = party_verdicts.where((F.col("status") == "ok") & F.col("vehicle_error").isNull())
    rows = ok.select(
        *(LINEAGE if lineage else []),
        "party_id",
        "collision_id",
        F.inline(F.filter("vehicles", lambda v: v["has_content"])),
    )
    return rows.select(
        *(LINEAGE if lineage else []),
        "party_id",
        "collision_id",
        "vehicle_number",
        *VEHICLE_FIELDS,
    )


def build_vehicles(
    party_verdicts: DataFrame, make_aliases: DataFrame, color_aliases: DataFrame, lineage: bool = False
) -> DataFrame:
    """The 13-column vehicles table; dictionary lookups never add or drop rows."""
    rows = unpivot_vehicles(party_verdicts, lineage=lineage)
    rows = standardize_makes(rows, "make_raw", make_aliases)
    rows = standardize_colors(rows, "color_raw", color_aliases)
    return rows.select(*(LINEAGE if lineage else []), *VEHICLES.column_names)


def parties_with_make(party_verdicts: DataFrame, make_aliases: DataFrame) -> DataFrame:
    """Accepted parties with the ``make`` of their record's first vehicle, NULL if it is unknown or there is none."""
    first = F.get(F.filter("vehicles", lambda v: v["has_content"]), 0)
    raw = F.when(F.col("vehicle_error").isNull(), first["make_raw"])
    rows = party_verdicts.where("status = 'ok'").select("collision_id", "party_number", raw.alias("make_raw"))
    return standardize_makes(rows, "make_raw", make_aliases)


def empty_like(df: DataFrame) -> DataFrame:
    return df.limit(0)


__all__ = [
    "accepted",
    "build_crashes",
    "build_parties",
    "build_people",
    "build_vehicles",
    "parties_with_make",
    "type_vehicle_groups",
    "unpivot_vehicles",
]
