"""Publishing, extending and reading a warehouse, from records made up for these tests."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from crashlake.contract import CRASHES, PARTIES, PEOPLE
from crashlake.plans import convert
from crashlake.sources.tables import CELL_TABLES
from crashlake.streaming import monitor
from tests.helpers import cells, joins

LOADED_AT = dt.datetime(2021, 5, 1)
RECORDS = [
    (CRASHES, 2019, [{"collision_id": "1"}, {"collision_id": "2"}]),
    (PARTIES, 2019, [
        {"party_id": "10", "collision_id": "1", "vehicle1_make": "TOYT"},
        {"party_id": "11", "collision_id": "3"},  # its crash comes a year later
    ]),
    (PEOPLE, 2019, [{"injured_wit_pass_id": "20", "collision_id": "1"}]),
    # Crash 2 and party 10 are loaded already, and crash 4 comes twice.
    (CRASHES, 2020, [{"collision_id": i} for i in ("3", "2", "4", "4")] + [{"collision_id": "5", "latitude": "north"}]),
    (PARTIES, 2020, [
        {"party_id": "12", "collision_id": "1", "vehicle1_make": "TOYT"},
        {"party_id": "10", "collision_id": "1", "vehicle1_make": "TOYT", "vehicle2_make": "TOYT"},
        {"party_id": "13", "collision_id": "99"},
    ]),
    (PEOPLE, 2020, [{"injured_wit_pass_id": "21", "collision_id": "3"}]),
]


def landing(spark, root, drop_header: str | None = None) -> str:
    """A landing root of two years; ``drop_header`` leaves a column out of the crashes header of 2020."""
    files, tables = [], {}
    for file_id, (table, year, rows) in enumerate(RECORDS, start=1):
        path = f"/landing/drop-1/{table.kind}_{year}.csv"
        own = cells(spark, table, rows, file_id, path)
        tables[table.name] = tables[table.name].union(own) if table.name in tables else own
        headers = [h for h in table.headers if not (h == drop_header and table is CRASHES and year == 2020)]
        files.append((file_id, path, 100, ",".join(headers)))
    for name, rows in tables.items():
        rows.write.parquet(f"{root}/{CELL_TABLES[name]}.parquet")
    spark.createDataFrame(files, "file_id long, file_path string, size_bytes long, header_line string").write.parquet(
        f"{root}/landed_files.parquet"
    )
    spark.createDataFrame([("TOYT", "TOYOTA")], "alias string, make string").write.parquet(f"{root}/make_aliases.parquet")
    spark.createDataFrame([("BLK", "BLACK")], "alias string, color string").write.parquet(f"{root}/color_aliases.parquet")
    return str(root)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return landing(spark, tmp_path_factory.mktemp("landing"))


@pytest.fixture(scope="module")
def first_year(spark, root, tmp_path_factory):
    dest = str(tmp_path_factory.mktemp("published") / "2019")
    convert.convert_extracts(spark, root, dest, loaded_at=LOADED_AT, up_to_year=2019)
    return dest


def test_a_stopped_stream_counts_nothing_twice(spark, scratch):
    folder, state = str(scratch / "records"), scratch / "state"
    crashes = {year: rows for table, year, rows in RECORDS if table is CRASHES}
    seen = []
    for year, file_id in ((2019, 1), (2020, 2), (2020, 3)):
        rows = [r | {"crash_date_time": f"3/1/{year} 7:50:00 AM"} for r in crashes[year]]
        cells(spark, CRASHES, rows, file_id).write.mode("append").parquet(folder)
        counts = monitor.streaming_monthly_crashes(spark, folder, f"{state}/checkpoint", f"{state}/changes")
        seen.append(sorted((r.month.year, r.crashes) for r in counts.collect()))
    assert seen == [[(2019, 2)], [(2019, 2), (2020, 3)], [(2019, 2), (2020, 3)]]


def test_known_keys_are_refused_without_sending_them_to_every_task(spark):
    error = "CAST(NULL AS struct<column_name:string, reason:string, raw_value:string>) error"
    verdict = spark.range(4).selectExpr("1L file_id", "id record_no", "id % 3 party_id", "'ok' status", error)
    found = convert.refuse_loaded(verdict, PARTIES, spark.range(1).selectExpr("id party_id"))
    assert {(r.record_no, r.status) for r in found.collect()} == {(0, "row"), (1, "ok"), (2, "ok"), (3, "row")}
    assert joins(found) == {"BroadcastHashJoin": 0, "SortMergeJoin": 2}
