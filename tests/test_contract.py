"""The declared contracts agree with the landed cell tables."""

from __future__ import annotations

from crashlake.contract import CRASHES, PARTIES, PEOPLE, VEHICLES, cell_name, normalize_header
from crashlake.sources import tables as src


def test_widths_and_column_counts():
    assert (CRASHES.width, PARTIES.width, PEOPLE.width) == (74, 48, 21)
    assert [len(t.columns) for t in (CRASHES, PARTIES, VEHICLES, PEOPLE)] == [78, 34, 13, 21]


def test_cell_names_match_the_landed_tables(spark, small_root):
    for table in (CRASHES, PARTIES, PEOPLE):
        cols = src.read_cells(spark, small_root, table).columns
        assert [c for c in cols if c in table.cell_names] == table.cell_names


def test_every_contract_cell_exists():
    for table in (CRASHES, PARTIES, PEOPLE):
        for col in table.columns:
            assert set(col.cells) <= set(table.cell_names), col


def test_header_naming():
    assert cell_name("CHP555Version") == "chp555_version"
    assert cell_name("IsAOIOneSameAsLocation") == "is_aoi_one_same_as_location"
    assert cell_name("V2IsVehicleTowed") == "v2_is_vehicle_towed"
    assert normalize_header("\tCollision   Id ") == "collision id"
    assert normalize_header("CollisionId") != normalize_header("Collision Id")
