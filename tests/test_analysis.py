"""Analysis tables over small hand-made rows."""

from __future__ import annotations

import collections
import datetime as dt
import math

from crashlake.contract import CRASHES, PARTIES, PEOPLE
from crashlake.operators import analysis
from crashlake.operators.components import connected
from crashlake.plans import build
from tests.helpers import cells, joins


def crashes_of(spark, rows):
    return build.build_crashes(cells(spark, CRASHES, rows))


def test_the_current_report_has_the_highest_version_and_null_ranks_lowest(spark):
    early, late = "1/1/2024 1:00:00 AM", "2/1/2024 1:00:00 AM"
    rows = [
        {"collision_id": "1", "report_version": "2", "modified_date": early},
        {"collision_id": "1", "report_version": "", "modified_date": late},
        {"collision_id": "1", "report_version": "2", "modified_date": ""},
        {"collision_id": "2", "modified_date": early},
        {"collision_id": "2", "modified_date": early},
        {"collision_id": "2", "report_version": "x9", "modified_date": late},  # rejected, so it doesn't compete
        {"collision_id": "3"},
    ]
    found = {r.collision_id: (r.record_no, r.report_version, r.modified_date, r.records) for r in analysis.current_reports(crashes_of(spark, rows)).collect()}
    day = dt.datetime(2024, 1, 1, 1)
    assert found == {1: (1, 2, day, 3), 2: (5, None, day, 2), 3: (7, None, None, 1)}


def test_overview_counts_repeated_rows_once(spark):
    crashes = crashes_of(spark, [{"collision_id": "1", "number_killed": "0"}, {"collision_id": "1", "number_killed": "1", "report_version": "2"}, {"collision_id": "2"}])
    party = {"party_id": "7", "collision_id": "1", "vehicle1_make": "A", "vehicle2_make": "B"}
    verdicts = analysis_parties(spark, [party, party | {"is_at_fault": "True"}, party | {"party_id": "8"}, {"party_id": "9"}, {"party_id": "9", "collision_id": "5"}])
    people = build.build_people(cells(spark, PEOPLE, [{"injured_wit_pass_id": "3", "collision_id": "1", "is_witness_only": w} for w in ("", "True", "False")]))
    parties, vehicles = build.accepted(verdicts, PARTIES), build.unpivot_vehicles(verdicts)
    found = {r.collision_id: tuple(r)[4:] for r in analysis.crash_overview(crashes, parties, vehicles, people).collect()}
    assert found == {1: (1, 2, 1, 4, 1, 1), 2: (None, 0, 0, 0, 0, 0)}


def analysis_parties(spark, rows):
    return build.verdicts(cells(spark, PARTIES, rows), PARTIES)


def test_conditions_keep_their_first_place(spark):
    texts = {"1": ["A, C/ a ", "//C,,B"], "2": ["0"], "3": ["", " / "]}
    crashes = crashes_of(spark, [{"collision_id": k, "special_condition": t} for k, ts in texts.items() for t in ts])
    found = {(r.collision_id, r.condition): r.position for r in analysis.crash_conditions(crashes).collect()}
    assert found == {(1, "A"): 1, (1, "C"): 1, (1, "a"): 3, (1, "B"): 2, (2, "0"): 1}


def test_a_long_chain_of_cells_is_one_hotspot(spark):
    # A winding road of 90 cells, a cell apart from it, one with a single crash, and points outside the box.
    chain = [(33.025 + 0.05 * i, -120.025 + 0.05 * (i % 2)) for i in range(90)]
    points = [*chain, *chain, (41.5, -115.0), (41.5, -115.0), (41.0, -123.0), (10.0, -120.0), (10.0, -120.0)]
    rows = [{"collision_id": str(i), "latitude": f"{a:.3f}", "longitude": f"{b:.3f}", "number_killed": str(i % 2)} for i, (a, b) in enumerate(points)]
    found = {tuple(r) for r in analysis.crash_hotspots(crashes_of(spark, rows)).collect()}
    first = (math.floor(33.025 * 20), math.floor(-120.025 * 20))
    assert found == {(*first, 90, 180, 90), (830, -2300, 1, 2, 1)}


def test_connected_groups_of_a_shuffled_path(spark):
    links = [((i * 37) % 101, ((i + 1) * 37) % 101) for i in range(100)] + [(200, 201), (201, 200), (300, 300)]
    found = {r.node: r.root for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 101)} | {201: 200}
    assert connected(spark.createDataFrame([], "a long, b long")).count() == 0


def test_make_suggestions_equal_all_pairs(spark):
    rows = [("ACME", "acme", m, t) for m, t in [("X", "car"), ("X", "car"), ("Y", None), (None, "van")]]
    rows += [("OTHER", "other", m, "bus") for m in ("Y", "Z", "x")]
    rows += [(None, s, m, t) for s, m, t in [("akme", "X", "car"), ("AKME", "X", "car"), ("Akme", "Y", "car"), ("odd", "Q", "car"), ("none", None, "car"), (None, "X", "car")]]
    rows += [(None, "twice", m, None) for m in ("X", "X", "X", "X", "Y", "Y")]
    table = spark.createDataFrame(rows, "make string, make_raw string, model string, type_description string")

    def vectors(place):
        out = collections.defaultdict(collections.Counter)
        for make, raw, *values in rows:
            if values[place] and (make or raw):
                out[make, None if make else raw.upper()][values[place]] += 1
        return out

    def cosine(a, b):
        return sum(a[k] * b[k] for k in a) / math.sqrt(sum(x * x for x in a.values()) * sum(x * x for x in b.values())) if a and b else 0.0

    models, types = vectors(0), vectors(1)
    expected = {}
    for _, spelling in [k for k in models if k[1]]:
        for make, _ in [k for k in models if k[0]]:
            if alike := cosine(models[None, spelling], models[make, None]):
                expected[spelling, make] = (alike, cosine(types[None, spelling], types[make, None]))
    found = {(r.spelling, r.make): r for r in analysis.suggest_makes(table).collect()}
    assert set(found) == set(expected)
    for key, (model, kind) in expected.items():
        assert math.isclose(found[key].model_similarity, model) and math.isclose(found[key].type_similarity, kind, abs_tol=1e-12)
    assert found["TWICE", "ACME"].model_similarity == 1.0 and found["AKME", "ACME"].vehicles == 3


def test_orphans_stand_beside_the_crash_records_of_their_file_year(spark):
    crash_cells = cells(spark, CRASHES, [{"collision_id": "1"}, {"collision_id": "bad"}], source="/in/drop-1/crashes_2020.csv")
    sources = ["/in/drop-1/parties_2020.csv", "/in/drop-1/parties_2021.csv", "/in/drop-2/parties.csv"]
    rows = [{"party_id": str(i), "collision_id": c, "source_file": s} for i, (c, s) in enumerate((c, s) for s in sources for c in ("1", "2", ""))]
    parties = build.build_parties(cells(spark, PARTIES, rows))
    found = analysis.orphans_by_year(build.build_crashes(crash_cells), {"parties": parties}, crash_cells).collect()
    assert {tuple(r) for r in found} == {
        ("parties", "/in/drop-1", 2020, 3, 1, 2),
        ("parties", "/in/drop-1", 2021, 3, 1, 0),
        ("parties", "/in/drop-2", None, 3, 1, 0),
    }


def test_each_person_counts_once_over_all_makes(spark):
    people = [(1, 1, "A"), (1, 1, "A"), (1, 2, None), (2, 1, "B"), (None, 1, "B"), (1, None, "B")]
    parties = [(1, 1, "ACME"), (1, 1, "ACME"), (1, 1, None), (1, 2, "BOLT"), (3, 1, "ACME"), (None, 1, "BOLT")]
    found = analysis.injuries_by_make(
        spark.createDataFrame(people, "collision_id long, party_number long, extent_of_injury_code string"),
        spark.createDataFrame(parties, "collision_id long, party_number long, make string"),
    )
    got = {(r.make, r.extent_of_injury_code): (round(r.people, 9), r.certain_people) for r in found.collect()}
    assert got == {("ACME", "A"): (round(4 / 3, 9), 0), (None, "A"): (round(2 / 3, 9), 0), ("BOLT", None): (1.0, 1)}


def test_injuries_by_make_sends_no_parties_to_every_task(spark):
    people = spark.range(4).selectExpr("id collision_id", "1L party_number", "'A' extent_of_injury_code")
    parties = spark.range(3).selectExpr("id collision_id", "1L party_number", "'ACME' make")
    found = analysis.injuries_by_make(people, parties)
    assert [tuple(r) for r in found.collect()] == [("ACME", "A", 3.0, 3)]
    assert joins(found) == {"BroadcastHashJoin": 0, "SortMergeJoin": 1}
