"""A one-year load built from hand-made records, checked against expected counts."""

from __future__ import annotations

import pytest

from crashlake.contract import CRASHES, PARTIES, PEOPLE
from crashlake.operators import integrity, reports
from crashlake.plans import build, convert
from crashlake.plans.typing import verdicts
from tests.helpers import cells, joins

DT = "1/2/2020 7:50:00 AM"


@pytest.fixture(scope="module")
def load(spark):
    crash_rows = [
        {"collision_id": "100", "crash_date_time": DT, "crash_time_description": "0750"},
        {"collision_id": "200", "crash_date_time": DT, "crash_time_description": "1520"},
        {"collision_id": "300", "latitude": "north"},
        {"collision_id": "", "crash_date_time": DT},
        {"collision_id": "400", "field_count": 70},
    ]
    party_rows = [
        {"party_id": "1", "collision_id": "100", "party_number": "1", "vehicle1_make": "toyt", "vehicle2_make": "MERZ"},
        {"party_id": "2", "collision_id": "100", "party_number": "2", "vehicle1_color": "BLK/WHI"},
        {"party_id": "3", "collision_id": "999", "party_number": "1"},
        {"party_id": "4", "collision_id": "200", "party_number": "1", "vehicle1_year": "2010", "vehicle2_year": "20O9"},
        {"party_id": "5", "collision_id": "200", "party_number": "2", "vehicle2_model": "Sedan"},
        {"party_id": "6", "collision_id": "", "party_number": "1", "v1_is_vehicle_towed": "False"},
        {"party_id": "7", "collision_id": "100", "stated_age": "1,000"},
    ]
    person_rows = [
        {"injured_wit_pass_id": "10", "collision_id": "200", "party_number": "1"},
        {"injured_wit_pass_id": "11", "collision_id": "200", "party_number": "", "is_witness_only": "True"},
    ]
    cv = verdicts(cells(spark, CRASHES, crash_rows), CRASHES)
    pv = verdicts(cells(spark, PARTIES, party_rows), PARTIES)
    ev = verdicts(cells(spark, PEOPLE, person_rows, file_id=3), PEOPLE)
    makes = spark.createDataFrame([("TOYT", "TOYOTA"), ("MERZ", "MERCEDES-BENZ")], "alias string, make string")
    colors = spark.createDataFrame([("BLK", "BLACK"), ("WHI", "WHITE")], "alias string, color string")
    return {
        "crash_cells": cells(spark, CRASHES, crash_rows),
        "cv": cv, "pv": pv, "ev": ev,
        "crashes": build.accepted(cv, CRASHES),
        "parties": build.accepted(pv, PARTIES),
        "people": build.accepted(ev, PEOPLE),
        "vehicles": build.build_vehicles(pv, makes, colors, lineage=True),
    }


def test_counts(load):
    assert load["crashes"].count() == 2
    assert sorted(r["party_id"] for r in load["parties"].collect()) == [1, 2, 3, 4, 5, 6]
    assert load["people"].count() == 2


def test_vehicles(load):
    got = sorted((r["party_id"], r["vehicle_number"], r["make"], r["color"], r["color_secondary"], r["is_towed"])
                 for r in load["vehicles"].collect())
    assert got == [
        (1, 1, "TOYOTA", None, None, None),
        (1, 2, "MERCEDES-BENZ", None, None, None),
        (2, 1, None, "BLACK", "WHITE", None),
        (5, 2, None, None, None, None),
        (6, 1, None, None, None, False),
    ]


def test_orphans(load):
    kids = {"parties": load["parties"], "vehicles": load["vehicles"], "injured_witness_passengers": load["people"]}
    counts = {r["table_name"]: r["orphan_rows"] for r in integrity.orphan_counts(load["crashes"], kids).collect()}
    assert counts == {"parties": 1, "vehicles": 0, "injured_witness_passengers": 0}
    rows = integrity.orphan_rows(load["crashes"], {"parties": load["parties"]}).collect()
    assert [(r["collision_id"]) for r in rows] == [999]


def test_reports(load):
    link = reports.person_party_link(load["people"], load["parties"]).collect()
    assert sorted((r["injured_witness_passenger_id"], r["party_id"], r["match_count"]) for r in link) == [
        (10, 4, 1), (11, None, 0)
    ]
    per = {r["vehicles"]: (r["parties"], r["gapped"]) for r in
           reports.vehicles_per_party(load["parties"], load["vehicles"]).collect()}
    assert per == {0: (2, 0), 1: (3, 1), 2: (1, 0)}
    summary = {(r["year"], r["time_case"]): r["crashes"] for r in reports.time_resolution_summary(load["crashes"]).collect()}
    assert summary == {(2020, "agree"): 1, (2020, "conflict"): 1, (None, "agree"): 1, (None, "conflict"): 1}
    childless = reports.childless_crashes(load["crashes"], load["parties"]).collect()
    assert childless == []


def test_a_load_does_not_shuffle_records_to_find_those_of_its_files(spark, monkeypatch, scratch):
    plans = []
    rows = cells(spark, CRASHES, [{"collision_id": "1"}, {"collision_id": "2", "file_id": 2}])
    monkeypatch.setattr(convert, "verdicts", lambda found, table: plans.append(joins(found)) or found.select("file_id"))
    monkeypatch.setattr(convert.src, "read_cells", lambda *_: rows)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = convert.staged_verdicts(spark, "", spark.range(2, 3).toDF("file_id"), str(scratch / "work"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert [r.file_id for r in found["crashes"].collect()] == [2]
    assert plans == [{"BroadcastHashJoin": 1, "SortMergeJoin": 0}] * 3


def test_verdicts_stay_the_same_when_few_columns_are_returned(spark):
    rows = [{"collision_id": "1", "beat": "7"}, {"collision_id": "2", "latitude": "north"}, {"collision_id": ""}, {"collision_id": "4", "field_count": 70}]
    made = cells(spark, CRASHES, rows)
    judged = ["record_no", "status", "error"]
    few = verdicts(made, CRASHES, ["collision_id"])
    assert "beat" not in few.columns and "latitude" not in few.columns
    assert few.select(*judged).collect() == verdicts(made, CRASHES).select(*judged).collect()
    assert [r.collision_id for r in build.accepted(few, CRASHES).collect()] == [1]
