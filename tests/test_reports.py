"""Reports, raw records and load stamps on small made-up rows."""

from __future__ import annotations

import datetime as dt
import time

from crashlake.operators import changes, integrity, reports
from crashlake.sources import scan
from tests.helpers import joins


def test_alias_evidence_counts_only_vehicles_with_a_model(spark):
    rows = [("ZETA", "Zeta", "Z1", "Van"), *[("ZETA", "Zeta", None, "Truck")] * 3, ("OMNI", None, None, "Bus")]
    vehicles = spark.createDataFrame(rows, "make_raw string, make string, model string, type_description string")
    found = [tuple(r) for r in reports.alias_evidence(vehicles, 3).collect()]
    assert found == [("ZETA", 1, "Z1", 1, "Van", True)]


def test_a_missing_cell_leaves_its_field_empty(spark):
    rows = [("1", None, "x,y", 3, None), ("1", "b", None, 2, None), ("1", None, "c", 3, "d,e")]
    cells = spark.createDataFrame(rows, "a string, b string, c string, field_count long, overflow_cells string")
    found = [r[0] for r in cells.select(integrity.record_text(cells, ["a", "b", "c"])).collect()]
    assert found == ['1,,"x,y"', "1,b", "1,,c,d,e"]


def test_people_without_a_party_number_stay_unmatched(spark):
    people = spark.createDataFrame(
        [(1, 1, 10, 5, 1), (1, 2, 11, 5, None), (1, 3, 12, None, None), (1, 4, 13, 6, 1)],
        "file_id long, record_no long, injured_witness_passenger_id long, collision_id long, party_number long",
    )
    parties = spark.createDataFrame([(5, 1, 100), (5, 1, 101), (5, None, 102), (None, None, 103)], "collision_id long, party_number long, party_id long")
    found = {(r[0], r.party_id, r.match_count) for r in reports.person_party_link(people, parties).collect()}
    assert found == {(10, 100, 2), (10, 101, 2), (11, None, 0), (12, None, 0), (13, None, 0)}


def test_local_paths_open_with_one_slash(scratch):
    (scratch / "x.csv").write_bytes(b"a,b\n")
    with scan._open(f"file:{scratch}/x.csv") as f:
        assert f.read() == b"a,b\n"


def test_people_of_a_key_with_many_parties_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(reports, "SHARED_FROM", 3)
    people = spark.range(20).selectExpr("1L file_id", "id record_no", "id injured_witness_passenger_id", "7L collision_id", "id % 2 party_number")
    parties = spark.range(10).selectExpr("id party_id", "7L collision_id", "1L party_number")
    link = reports.person_party_link(people, parties)
    found = sorted((r[0], r.party_id, r.match_count) for r in link.where("party_number = 1").collect())
    assert found == [(person, party, 10) for person in range(1, 20, 2) for party in range(10)]
    assert link.where("party_number = 0 AND party_id IS NULL AND match_count = 0").count() == 10
    # Only the list of such keys is sent to every task, not the parties.
    assert joins(link) == {"BroadcastHashJoin": 1, "SortMergeJoin": 2}


def test_orphans_are_found_without_sending_the_crashes_to_every_task(spark):
    crashes = spark.range(3).selectExpr("nullif(id, 0) collision_id")
    parties = spark.range(6).selectExpr("nullif(id % 4, 0) collision_id")
    counts = integrity.orphan_counts(crashes, {"parties": parties})
    assert [tuple(r) for r in counts.collect()] == [("parties", 1)]
    assert "SortMergeJoin [collision_id" in counts._jdf.queryExecution().sparkPlan().toString()


def test_each_table_is_built_once_for_all_its_rules(spark):
    crashes, parties = spark.range(1).toDF("collision_id"), spark.range(2).selectExpr("nullif(id, 0) party_id")
    people = spark.range(1).toDF("injured_witness_passenger_id")
    vehicles = spark.range(3).selectExpr("1L party_id", "nullif(id, 0) % 1 vehicle_number")
    columns = [f"nullif(string(id), '0') {c}" for c in integrity.METADATA_NOT_NULL if c != "record_type"]
    metadata = spark.range(7).selectExpr("if(id < 3, 'other', 'file_load') record_type", *columns)
    tables = {"crashes": crashes, "parties": parties, "vehicles": vehicles, "injured_witness_passengers": people}
    found = integrity.constraint_violations(tables, metadata)
    broken = {(r.table_name, r.rule): r.violations for r in found.collect()}
    assert broken.pop(("metadata", "check:record_type")) == 3 and broken.pop(("metadata", "not_null:record_type")) == 0
    assert broken.pop(("vehicles", "unique:party_id,vehicle_number")) == 2 and broken.pop(("vehicles", "not_null:party_id")) == 0
    assert broken.pop(("crashes", "not_null:collision_id")) == 0
    assert broken.pop(("injured_witness_passengers", "not_null:injured_witness_passenger_id")) == 0
    assert set(broken.values()) == {1}
    assert found._jdf.queryExecution().sparkPlan().toString().count("Range (0, 7") == 1


def test_crashes_are_read_once_for_each_year_and_all_years(spark):
    row = "date'2020-01-01' crash_date, '10:00:00' crash_time, '10:00:00' crash_time_merged, '1000' crash_time_description"
    crashes = spark.range(3).selectExpr(*row.split(", ")).union(spark.range(1).selectExpr(*row.replace("date'2020-01-01'", "CAST(NULL AS date)").split(", ")))
    found = reports.time_resolution_summary(crashes.repartition(2))
    assert {tuple(r) for r in found.collect()} == {(2020, "agree", 3), (None, "agree", 4)}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 2


def test_tasks_that_match_orphans_do_not_grow_with_the_merged_bytes(spark):
    rows = spark.range(10).toDF("collision_id")
    plan = integrity.orphan_counts(rows, {"parties": rows})._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "hashpartitioning(collision_id" in line]
    assert shuffles and all("REPARTITION_BY_NUM" in line for line in shuffles)


def test_the_year_of_a_row_is_found_once_for_all_its_columns(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(changes, "stored", lambda rows, name: plans.append(rows._jdf.queryExecution().optimizedPlan().toString()) or rows)
    rows = spark.range(2).selectExpr("concat('/drop/crashes_', 2020 + id, '.csv') source_file", "'a' lane", "string(id) beat")
    found = changes.value_shifts({"crashes": rows.repartition(1)})
    assert {(r["column_name"], r["year"], r["shift"]) for r in found.collect()} == {("lane", 2021, 0.0), ("beat", 2021, 1.0)}
    above = plans[0].partition("Generate inline")[0]
    assert "source_file" not in above


def test_both_sides_of_a_difference_come_from_one_count(spark):
    old = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "id long, name string").repartition(1)
    new = spark.createDataFrame([(1, "a"), (2, None), (3, None), (3, None)], "id long, name string").repartition(1)
    found = integrity.snapshot_diff(old, new)
    assert sorted(map(str, map(tuple, found.collect()))) == ["('actual_only', 1, 'a')", *["('expected_only', 3, None)"] * 2]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 2


def test_incoming_keys_and_orphans_read_typed_records_once(spark):
    typed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            typed.add(batch.num_rows)
            yield batch

    def rows(ids):
        made = spark.createDataFrame([(1 + i, f"/drop/crashes_{2024 + i}.csv", 1, key) for i, key in enumerate(ids)], "file_id long, source_file string, record_no long, collision_id long")
        return made.mapInArrow(count, made.schema)

    assert [tuple(r) for r in integrity.key_collisions(rows([7, 7]), 2024).collect()] == [(2, 1, 7, "/drop/crashes_2024.csv", 7, 7)]
    assert typed.value == 2
    assert [tuple(r) for r in integrity.orphan_rows(rows([7]), {"parties": rows([7, 8])}).collect()] == [("parties", 2, 1, 8)]
    assert typed.value == 5


def test_more_tasks_match_the_orphans_of_more_ids(spark, monkeypatch):
    monkeypatch.setattr(integrity, "TASK_IDS", 2)
    rows = spark.range(10).toDF("collision_id")
    counts = integrity.orphan_counts(rows, {"parties": rows})
    assert "hashpartitioning(collision_id" in (plan := counts._jdf.queryExecution().executedPlan().toString())
    assert ", 10), REPARTITION_BY_NUM" in plan
    assert [tuple(r) for r in counts.collect()] == [("parties", 0)]
