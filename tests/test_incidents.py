"""Chains, positions and shared circumstances of crashes over small hand-made rows."""

from __future__ import annotations

import itertools
import random
import statistics

import pytest

from crashlake.contract import CRASHES, PARTIES
from crashlake.operators import changes, incidents
from crashlake.operators.ordered import in_order, with_last
from crashlake.plans import build
from tests.helpers import cells


@pytest.fixture()
def many_parts(spark):
    """Keeps small tables in several parts, as large ones are."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


def crashes_of(spark, rows):
    return build.build_crashes(cells(spark, CRASHES, rows))


def test_rows_look_back_across_parts(spark, many_parts):
    values = [None if i % 7 else i for i in range(200)]
    values[60:160] = [None] * 100  # longer than a part
    shuffled = random.Random(1).sample(list(enumerate(values)), 200)
    rows = in_order(spark.createDataFrame(shuffled, "i long, v long"), "i")
    assert rows.select("_part").distinct().count() > 1
    found = {r.i: r for r in with_last(with_last(rows, "before", rows["v"]), "upto", rows["v"], current=True).collect()}

    def last(seen):
        return next((v for v in reversed(seen) if v is not None), None)

    assert all(found[i]._place == i for i in range(200))
    assert [found[i].before for i in range(200)] == [last(values[:i]) for i in range(200)]
    assert [found[i].upto for i in range(200)] == [last(values[: i + 1]) for i in range(200)]
    assert in_order(rows.select("i").limit(0), "i").count() == 0


def test_chains_run_past_midnight_and_stay_on_their_road(spark, many_parts):
    road = {"county_code": "1", "primary_road": "Main St"}
    times = ["1/1/2024 10:00:00 PM", "1/1/2024 11:59:59 PM", "1/2/2024 1:59:59 AM", "1/2/2024 1:59:59 AM", "1/2/2024 4:00:00 AM"]
    rows = [road | {"collision_id": str(i + 1), "crash_date_time": t} for i, t in enumerate(times)]
    rows[1]["primary_road"] = "MAIN ST"
    rows += [
        road | {"collision_id": "6", "crash_date_time": times[0], "county_code": "2"},
        road | {"collision_id": "7", "crash_date_time": times[0], "primary_road": ""},
        road | {"collision_id": "8"},
    ]
    found = {r[0]: tuple(r)[1:] for r in incidents.secondary_crashes(crashes_of(spark, rows)).collect()}
    assert found == {1: (1, 1, None), 2: (1, 2, 7199), 3: (1, 3, 7200), 4: (1, 4, 0), 5: (5, 1, None), 6: (6, 1, None)}


def test_places_come_from_the_median_of_the_intersection(spark):
    rng = random.Random(2)
    here = {"city_name": "Town", "primary_road": "A", "secondary_road": "b"}
    points = [(round(rng.uniform(33, 41), 3), round(-rng.uniform(115, 124), 3)) for _ in range(6)]
    points += points[:2]
    rows = [here | {"collision_id": str(i), "latitude": str(a), "longitude": str(abs(b) if i == 3 else b)} for i, (a, b) in enumerate(points)]
    rows += [
        here | {"collision_id": "20", "primary_road": "B", "secondary_road": "a"},
        here | {"collision_id": "21", "latitude": "10", "longitude": "-120"},
        here | {"collision_id": "22", "secondary_road": ""},
        here | {"collision_id": "23", "secondary_road": "c"},
    ]
    found = {r[0]: tuple(r)[1:] for r in incidents.locate_crashes(crashes_of(spark, rows)).collect()}
    middle = tuple(statistics.median(axis) for axis in zip(*points, strict=True))
    assert {i: found[i] for i in range(8)} == {i: (*p, "flipped" if i == 3 else "stated", 0) for i, p in enumerate(points)}
    assert found[20] == found[21] == (*map(pytest.approx, middle), "intersection", 8)
    assert found[22] == found[23] == (None, None, "none", 0)


def test_common_sets_equal_a_count_of_all_sets(spark):
    rng = random.Random(3)
    names = ("weather_1", "lighting_description", "hit_run")
    rows = [{n: rng.choice(["", "x", "y", "x", "rare" if i % 9 == 0 else "y"]) for n in names} | {"collision_id": str(i), "number_killed": rng.choice("001")} for i in range(60)]
    counts, fatal = {}, {}
    for row in rows:
        held = [n for n in names if row[n]]
        for chosen in itertools.chain.from_iterable(itertools.combinations(held, k) for k in range(1, 4)):
            key = tuple(row[n] if n in chosen else None for n in names)
            counts[key] = counts.get(key, 0) + 1
            fatal[key] = fatal.get(key, 0) + (row["number_killed"] != "0")
    share = sum(r["number_killed"] != "0" for r in rows) / 60
    expected = {k: (c, fatal[k], pytest.approx(fatal[k] / c / share)) for k, c in counts.items() if c * 10 >= 60}
    result = incidents.factor_combinations(crashes_of(spark, [*rows, rows[0]]), 10, names)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in result.collect()} == expected
    assert incidents.factor_combinations(crashes_of(spark, []), 10, names).count() == 0


def test_revisions_list_each_changed_column(spark, many_parts):
    rows = [
        {"report_version": "2", "beat": "7", "is_deleted": "True"},
        {"report_version": "1", "beat": "7", "prepared_date": "01/02/2024 1:00:00 AM"},
        {"report_version": "", "beat": "8", "prepared_date": "1/2/2024 1:00:00 AM"},
        {"report_version": "2", "beat": "7", "is_deleted": "True"},
    ]
    rows = [r | {"collision_id": "5"} for r in rows] + [{"collision_id": "6", "beat": "9"}]
    found = {tuple(r) for r in changes.report_revisions(crashes_of(spark, rows)).collect()}
    assert found == {
        (5, 1, 2, 1, 3, "report_version", None, "1"),
        (5, 1, 2, 1, 3, "beat", "8", "7"),
        (5, 1, 1, 1, 2, "report_version", "1", "2"),
        (5, 1, 1, 1, 2, "is_deleted", None, "true"),
        (5, 1, 1, 1, 2, "prepared_date", "2024-01-02 01:00:00", None),
    }


def test_shifts_compare_each_year_with_the_one_before(spark):
    years = {"2020": ["a", "a", "b", ""], "2021": ["a", "c"], "2023": ["a"]}
    rows = [{"party_id": "1", "lane": v, "source_file": f"/drop/parties_{y}.csv"} for y, lanes in years.items() for v in lanes]
    rows.append({"party_id": "1", "lane": "z", "source_file": "/drop/parties.csv"})
    parties = build.build_parties(cells(spark, PARTIES, rows))
    found = {(r.column_name, r.year): tuple(r)[3:] for r in changes.value_shifts({"parties": parties}).collect()}
    assert found["lane", 2021] == (2, 1, 1, 2, 0.5)  # c is new, b and NULL are lost
    assert found["race_code", 2021] == (2, 0, 0, 0, 0.0)
    assert {year for _, year in found} == {2021} and ("source_file", 2021) not in found
