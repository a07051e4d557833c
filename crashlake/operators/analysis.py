"""Tables that crash analyses start from, built over the typed tables.

Crashes are reduced to their current reports first, and child rows to distinct
keys before they are counted, so that re-sent records and the catch-all
collision id neither raise a count nor burden a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.functions.cells import WHITESPACE
from crashlake.operators.components import connected
from crashlake.operators.reports import DEFAULT_BOX
from crashlake.session import stored
from crashlake.sources.manifest import name_year, parent_folder

#: What makes a report the current one, most important first; NULL ranks below any value.
PREFERENCE = ("report_version", "modified_date", "file_id", "record_no")


def current_reports(crashes: DataFrame, *columns: str) -> DataFrame:
    """One row per crash: where its current report stands, the given columns of it, and how many records there are."""
    best = F.max(F.struct(*PREFERENCE, *columns)).alias("best")
    found = crashes.groupBy("collision_id").agg(best, F.count("*").alias("records"))
    kept = [F.col(f"best.{c}").alias(c) for c in ("file_id", "record_no", "report_version", "modified_date", *columns)]
    return found.select("collision_id", *kept, "records")


def crash_overview(crashes: DataFrame, parties: DataFrame, vehicles: DataFrame, people: DataFrame) -> DataFrame:
    """One row per crash with its parties, vehicles and people, each counted once."""

    def tagged(rows: DataFrame, kind: str, key: str, number, flag) -> DataFrame:
        return rows.where("collision_id IS NOT NULL").select(
            "collision_id", F.lit(kind).alias("kind"), F.col(key).alias("id"), number.alias("number"), flag.alias("flag")
        )

    none = F.lit(None).cast("bigint")
    children = (
        tagged(parties, "party", "party_id", none, F.col("is_at_fault"))
        .union(tagged(vehicles, "vehicle", "party_id", F.col("vehicle_number"), F.lit(False)))
        .union(tagged(people, "person", "injured_witness_passenger_id", none, F.col("is_witness_only")))
    )
    distinct = children.groupBy("collision_id", "kind", "id", "number").agg(F.coalesce(F.bool_or("flag"), F.lit(False)).alias("flag"))
    counts = {
        "parties": F.col("kind") == "party",
        "at_fault_parties": (F.col("kind") == "party") & F.col("flag"),
        "vehicles": F.col("kind") == "vehicle",
        "people": F.col("kind") == "person",
        "witnesses": (F.col("kind") == "person") & F.col("flag"),
    }
    counted = distinct.groupBy("collision_id").agg(*(F.count_if(which).alias(name) for name, which in counts.items()))
    facts = ("crash_date", "crash_time", "number_injured", "number_killed")
    joined = current_reports(crashes, *facts).join(counted.hint("merge"), "collision_id", "left")
    return joined.select("collision_id", *facts, *(F.coalesce(name, F.lit(0)).alias(name) for name in counts))


def crash_conditions(crashes: DataFrame) -> DataFrame:
    """One row per crash and special condition, with the condition's first place in the crash's list."""
    parts = F.transform(F.split("special_condition", "[/,]"), lambda part: F.btrim(part, F.lit(WHITESPACE)))
    listed = crashes.select("collision_id", F.posexplode(F.filter(parts, lambda part: part != "")).alias("place", "condition"))
    return listed.groupBy("collision_id", "condition").agg((F.min("place") + 1).cast("int").alias("position"))


def crash_hotspots(
    crashes: DataFrame, min_crashes: int = 2, cells_per_degree: int = 20, box: tuple[float, float, float, float] = DEFAULT_BOX
) -> DataFrame:
    """Connected areas of grid cells with at least ``min_crashes`` crashes each, named by their first cell."""
    lat_min, lat_max, lon_min, lon_max = box
    placed = current_reports(crashes, "latitude", "longitude", "number_killed").where(
        F.col("latitude").between(lat_min, lat_max) & F.col("longitude").between(lon_min, lon_max)
    )
    cell = F.struct(*(F.floor(F.col(c) * F.lit(float(cells_per_degree))).alias(n) for c, n in (("latitude", "lat_cell"), ("longitude", "lon_cell"))))
    hot = placed.groupBy(cell.alias("cell")).agg(F.count("*").alias("crashes"), F.count_if(F.col("number_killed") > 0).alias("fatal"))
    hot = stored(hot.where(F.col("crashes") >= min_crashes), "hot-cells")
    # Each cell asks four of its eight neighbours; the other four ask it.
    around = F.array(*(F.struct((F.col("cell.lat_cell") + i).alias("lat_cell"), (F.col("cell.lon_cell") + j).alias("lon_cell")) for i, j in ((0, 1), (1, -1), (1, 0), (1, 1))))
    asked = hot.select(F.col("cell").alias("a"), F.explode(around).alias("b"))
    areas = connected(asked.join(hot.select(F.col("cell").alias("b")), "b", "left_semi").select("a", "b"))
    named = hot.join(areas.withColumnRenamed("node", "cell"), "cell", "left").withColumn("root", F.coalesce("root", "cell"))
    found = named.groupBy("root").agg(F.count("*").alias("cells"), F.sum("crashes").alias("crashes"), F.sum("fatal").alias("fatal_crashes"))
    return found.select("root.lat_cell", "root.lon_cell", "cells", "crashes", "fatal_crashes")


def _cosines(spellings: DataFrame, makes: DataFrame, column: str, name: str) -> DataFrame:
    """Cosine of the row counts per value of ``column`` for each spelling and make that share a value."""

    def counts(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        counted = rows.where(F.col(column).isNotNull()).groupBy(key, column).agg(F.count("*").cast("double").alias(f"n_{key}"))
        return counted, counted.groupBy(key).agg(F.sum(F.col(f"n_{key}") * F.col(f"n_{key}")).alias(f"square_{key}"))

    rare, rare_squares = counts(spellings, "spelling")
    known, known_squares = counts(makes, "make")
    # One row for each value lists its makes, so a common value is no larger on that side than a rare one.
    index = known.groupBy(column).agg(F.collect_list(F.struct("make", "n_make")).alias("makes"))
    met = rare.join(index, column).select("spelling", "n_spelling", F.inline("makes"))
    dots = met.groupBy("spelling", "make").agg(F.sum(F.col("n_spelling") * F.col("n_make")).alias("dot"))
    cosine = F.least(F.lit(1.0), F.col("dot") / F.sqrt(F.col("square_spelling") * F.col("square_make")))
    return dots.join(rare_squares, "spelling").join(known_squares, "make").select("spelling", "make", cosine.alias(name))


def suggest_makes(vehicles: DataFrame) -> DataFrame:
    """Each unmapped make spelling beside the makes it shares models with, and how alike their models and types are."""
    own = vehicles.select("make", F.upper("make_raw").alias("spelling"), "model", "type_description")
    spellings, makes = own.where("make IS NULL AND spelling IS NOT NULL"), own.where("make IS NOT NULL")
    totals = spellings.groupBy("spelling").agg(F.count("*").alias("vehicles"))
    models = _cosines(spellings, makes, "model", "model_similarity")
    types = _cosines(spellings, makes, "type_description", "type_similarity")
    return models.join(types, ["spelling", "make"], "left").join(totals, "spelling").select(
        "spelling", "make", "vehicles", "model_similarity", F.coalesce("type_similarity", F.lit(0.0)).alias("type_similarity")
    )


def injuries_by_make(people: DataFrame, parties: DataFrame) -> DataFrame:
    """People per make of their vehicle and extent of injury, each person counted once.

    A person who matches several parties is split equally over them. Both
    sides are counted per key first, so the catch-all collision id meets
    itself in a few rows. ``parties`` holds each party's ``make``.
    """
    keys = ["collision_id", "party_number"]
    held = people.groupBy(*keys, "extent_of_injury_code").agg(F.count("*").alias("persons"))
    makes = parties.groupBy(*keys, "make").agg(F.count("*").alias("n"))
    matches = makes.groupBy(*keys).agg(F.sum("n").alias("matches"), F.collect_list(F.struct("make", "n")).alias("makes"))
    met = held.join(matches.hint("merge"), keys).select("extent_of_injury_code", "persons", "matches", F.inline("makes"))
    return met.groupBy("make", "extent_of_injury_code").agg(
        F.sum(F.col("persons") * F.col("n") / F.col("matches")).alias("people"),
        F.coalesce(F.sum(F.when(F.col("matches") == 1, F.col("persons"))), F.lit(0)).alias("certain_people"),
    )


def orphans_by_year(parents: DataFrame, children: dict[str, DataFrame], parent_cells: DataFrame) -> DataFrame:
    """Child rows and orphans per table, folder and file year, beside the parent records that arrived there."""
    place = [parent_folder(F.col("source_file")).alias("folder"), name_year(F.col("source_file")).alias("year")]
    counted = None
    for name, rows in children.items():
        part = rows.groupBy(F.lit(name).alias("table_name"), *place, "collision_id").agg(F.count("*").alias("n"))
        counted = part if counted is None else counted.union(part)
    keys = parents.select("collision_id").distinct().withColumn("found", F.lit(True))
    orphan = F.col("collision_id").isNotNull() & F.col("found").isNull()
    groups = counted.join(keys.hint("merge"), "collision_id", "left").groupBy("table_name", "folder", "year").agg(
        F.sum("n").alias("child_rows"), F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).alias("orphan_rows")
    )
    arrived = parent_cells.groupBy(*place).agg(F.count("*").alias("crash_records")).toDF("_folder", "_year", "crash_records")
    same = F.col("folder").eqNullSafe(F.col("_folder")) & F.col("year").eqNullSafe(F.col("_year"))
    return groups.join(arrived, same, "left").select(
        "table_name", "folder", "year", "child_rows", "orphan_rows", F.coalesce("crash_records", F.lit(0)).alias("crash_records")
    )
