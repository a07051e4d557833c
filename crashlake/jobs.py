"""Runnable jobs over a landing root.

Every function here takes a Spark session and the landing root (the folder
holding the landed tables) and returns a DataFrame; nothing is collected.
They are thin compositions of the operators in ``crashlake.operators``,
``crashlake.plans`` and ``crashlake.sources``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.contract import CRASHES, PARTIES, PEOPLE, VEHICLES, _cols
from crashlake.functions.dictionary import standardize_colors as add_colors
from crashlake.functions.dictionary import standardize_makes as add_makes
from crashlake.operators import analysis, changes, incidents, integrity, provenance, reports, typing_jobs
from crashlake.operators.dictionary_audit import audit_dictionary
from crashlake.operators.rejects import (
    child_group_rejects,
    invalid_rows,
    ragged_rows,
    rejects_table,
    strict_gate,
    truncated_files,
)
from crashlake.plans import build, warehouse
from crashlake.plans import convert as conversion
from crashlake.plans.typing import apply_contract, verdicts
from crashlake.session import fresh_path, stored
from crashlake.streaming import monitor as streams
from crashlake.sources import manifest as mf
from crashlake.sources import tables as src

# ---------------------------------------------------------------- typing jobs

CLEAN_TEXT_COLUMNS = ["ncic_code", "beat", "city_code", "city_name", "primary_road", "special_condition"]
INTEGER_COLUMNS = ["party_id", "collision_id", "party_number", "speed_limit", "stated_age", "thru_lanes", "total_lanes"]
REAL_COLUMNS = ["latitude", "longitude", "milepost_distance", "secondary_distance"]
BOOLEAN_COLUMNS = [
    "is_preliminary", "city_is_active", "city_is_incorporated", "has_photographs",
    "is_attachments_mailed", "is_deleted", "is_highway_related", "is_tow_away",
    "primary_collision_factor_is_cited", "is_county_road", "is_freeway",
    "is_additonal_object_struck", "has_digital_media_files",
    "is_location_refer_to_narrative", "is_aoi_one_same_as_location",
]
DATETIME_COLUMNS = ["crash_date_time", "prepared_date", "reviewed_date", "created_date", "modified_date"]
DATETIME_SPLITS = [
    ("crash_date_time", "crash_date", "crash_time_merged"),
    ("notification_date", "notification_date", "notification_time_merged"),
]
CLOCK_COLUMNS = ["crash_time_description", "notification_time_description"]
TIME_RESOLUTIONS = [
    ("crash_date_time", "crash_time_description", "crash_time"),
    ("notification_date", "notification_time_description", "notification_time"),
]
# A party contract of a few columns, to show the contract machinery on its own.
PARTY_SUBSET_CONTRACT = _cols("""
party_id | int | PartyId
collision_id | int | CollisionId
party_number | int | PartyNumber
party_type | text | PartyType
is_at_fault | bool | IsAtFault
is_on_duty_emergency_vehicle | bool | IsOnDutyEmergencyVehicle
is_hit_and_run | bool | IsHitAndRun
speed_limit | int | SpeedLimit
stated_age | int | StatedAge
gender_code | text | GenderCode
race_code | text | RaceCode
lane | text | Lane
thru_lanes | int | ThruLanes
total_lanes | int | TotalLanes
is_dre_conducted | bool | IsDREConducted
""")


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    return typing_jobs.clean_text(src.crash_cells(spark, root), CLEAN_TEXT_COLUMNS)


def type_integers(spark: SparkSession, root: str) -> DataFrame:
    return typing_jobs.type_integers(src.party_cells(spark, root), INTEGER_COLUMNS)


def type_reals(spark: SparkSession, root: str) -> DataFrame:
    return typing_jobs.type_reals(src.crash_cells(spark, root), REAL_COLUMNS)


def type_booleans(spark: SparkSession, root: str) -> DataFrame:
    return typing_jobs.type_booleans(src.crash_cells(spark, root), BOOLEAN_COLUMNS)


def type_datetimes(spark: SparkSession, root: str) -> DataFrame:
    return typing_jobs.type_datetimes(src.crash_cells(spark, root), DATETIME_COLUMNS)


def split_datetimes(spark: SparkSession, root: str) -> DataFrame:
    return typing_jobs.split_datetimes(src.crash_cells(spark, root), DATETIME_SPLITS)


def normalize_clock_text(spark: SparkSession, root: str) -> DataFrame:
    return typing_jobs.normalize_clock_text(src.crash_cells(spark, root), CLOCK_COLUMNS)


def resolve_time_of_day(spark: SparkSession, root: str) -> DataFrame:
    return typing_jobs.resolve_time_of_day(src.crash_cells(spark, root), TIME_RESOLUTIONS)


def apply_party_contract(spark: SparkSession, root: str) -> DataFrame:
    cells = src.party_cells(spark, root).where(F.col("field_count") == PARTIES.width)
    return apply_contract(cells, PARTY_SUBSET_CONTRACT)


def type_vehicle_groups(spark: SparkSession, root: str) -> DataFrame:
    return build.type_vehicle_groups(verdicts(src.party_cells(spark, root), PARTIES))


# ---------------------------------------------------------------- table builds


#: The columns of a party that its vehicles carry.
VEHICLE_KEYS = ("party_id", "collision_id")


def crash_verdicts(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    return verdicts(src.crash_cells(spark, root), CRASHES, columns)


def party_verdicts(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    return verdicts(src.party_cells(spark, root), PARTIES, columns)


def person_verdicts(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    return verdicts(src.person_cells(spark, root), PEOPLE, columns)


def staged_party_verdicts(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The typed party records kept in the shared folder, for jobs that use both parties and vehicles."""
    return stored(party_verdicts(spark, root, columns), "party-verdicts")


def build_crashes(spark: SparkSession, root: str) -> DataFrame:
    return build.accepted(crash_verdicts(spark, root), CRASHES).drop("source_file")


def build_parties(spark: SparkSession, root: str) -> DataFrame:
    return build.accepted(party_verdicts(spark, root), PARTIES).drop("source_file")


def build_people(spark: SparkSession, root: str) -> DataFrame:
    return build.accepted(person_verdicts(spark, root), PEOPLE).drop("source_file")


def unpivot_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return build.unpivot_vehicles(party_verdicts(spark, root))


def build_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return build.build_vehicles(
        party_verdicts(spark, root, VEHICLE_KEYS), src.make_aliases(spark, root), src.color_aliases(spark, root)
    )


# ---------------------------------------------------------------- rejects


def reject_ragged_rows(spark: SparkSession, root: str) -> DataFrame:
    parts = [ragged_rows(src.read_cells(spark, root, t), t) for t in (CRASHES, PARTIES, PEOPLE)]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("table_name", "file_id", "record_no", "field_count", "expected_fields")


def reject_invalid_rows(spark: SparkSession, root: str) -> DataFrame:
    parts = [
        invalid_rows(crash_verdicts(spark, root), CRASHES),
        invalid_rows(party_verdicts(spark, root), PARTIES),
        invalid_rows(person_verdicts(spark, root), PEOPLE),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("table_name", "file_id", "record_no", "column_name", "reason", "raw_value")


def reject_child_groups(spark: SparkSession, root: str) -> DataFrame:
    return child_group_rejects(party_verdicts(spark, root)).drop("source_file")


def all_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The rejects table: ragged, invalid and vehicle-group defects of every kind."""
    ragged = [ragged_rows(src.read_cells(spark, root, t), t) for t in (CRASHES, PARTIES, PEOPLE)]
    pv = party_verdicts(spark, root)
    invalid = [
        invalid_rows(crash_verdicts(spark, root), CRASHES),
        invalid_rows(pv, PARTIES),
        invalid_rows(person_verdicts(spark, root), PEOPLE),
    ]
    return rejects_table(
        ragged[0].unionByName(ragged[1]).unionByName(ragged[2]),
        invalid[0].unionByName(invalid[1]).unionByName(invalid[2]),
        child_group_rejects(pv),
    )


def strict_gate_job(spark: SparkSession, root: str) -> DataFrame:
    return strict_gate(all_rejects(spark, root))


def truncated_files_job(spark: SparkSession, root: str) -> DataFrame:
    parts = [truncated_files(src.read_cells(spark, root, t), t) for t in (CRASHES, PARTIES, PEOPLE)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------- dictionaries


def standardize_makes(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct non-blank raw make with its maker and vehicle count."""
    raw = unpivot_vehicles(spark, root).where(F.col("make_raw").isNotNull())
    counted = raw.groupBy("make_raw").agg(F.count(F.lit(1)).alias("vehicles"))
    return add_makes(counted, "make_raw", src.make_aliases(spark, root)).select(
        "make_raw", "make", F.col("vehicles").cast("bigint")
    )


def standardize_colors(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct non-blank raw colour text with up to two colours and its vehicle count."""
    raw = unpivot_vehicles(spark, root).where(F.col("color_raw").isNotNull())
    counted = raw.groupBy("color_raw").agg(F.count(F.lit(1)).alias("vehicles"))
    return add_colors(counted, "color_raw", src.color_aliases(spark, root)).select(
        "color_raw", "color", "color_secondary", F.col("vehicles").cast("bigint")
    )


def audit_dictionaries(spark: SparkSession, root: str) -> DataFrame:
    names = src.canonical_names(spark, root)
    return audit_dictionary(src.make_aliases(spark, root), "make", names, "make").unionByName(
        audit_dictionary(src.color_aliases(spark, root), "color", names, "color")
    )


# ---------------------------------------------------------------- integrity


def _vehicles(spark: SparkSession, root: str, verdict: DataFrame, lineage: bool = False) -> DataFrame:
    return build.build_vehicles(verdict, src.make_aliases(spark, root), src.color_aliases(spark, root), lineage=lineage)


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    pv = staged_party_verdicts(spark, root)
    parts = [
        integrity.duplicate_keys(build.accepted(crash_verdicts(spark, root), CRASHES), "crashes", CRASHES.key),
        integrity.duplicate_keys(build.accepted(pv, PARTIES), "parties", PARTIES.key),
        integrity.duplicate_keys(build.accepted(person_verdicts(spark, root), PEOPLE), PEOPLE.name, PEOPLE.key),
        integrity.duplicate_keys(_vehicles(spark, root, pv, lineage=True), "vehicles", VEHICLES.key),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Files of years up to this one count as loaded; the next year's files are incoming.
KEY_COLLISION_LOADED_UP_TO = 2024


def key_collisions(spark: SparkSession, root: str, loaded_up_to: int = KEY_COLLISION_LOADED_UP_TO) -> DataFrame:
    return integrity.key_collisions(build.accepted(crash_verdicts(spark, root), CRASHES), loaded_up_to)


def _children(spark: SparkSession, root: str, with_vehicles: bool = True) -> dict[str, DataFrame]:
    pv = staged_party_verdicts(spark, root) if with_vehicles else party_verdicts(spark, root)
    return _child_tables(spark, root, pv, person_verdicts(spark, root), with_vehicles)


def _child_tables(spark: SparkSession, root: str, pv: DataFrame, people: DataFrame, with_vehicles: bool = True) -> dict[str, DataFrame]:
    kids = {"parties": build.accepted(pv, PARTIES)}
    if with_vehicles:
        kids["vehicles"] = _vehicles(spark, root, pv, lineage=True)
    kids[PEOPLE.name] = build.accepted(people, PEOPLE)
    return kids


def _orphan_counts(spark: SparkSession, root: str, typed: dict[str, DataFrame]) -> DataFrame:
    kids = _child_tables(spark, root, typed["parties"], typed["injuredwitnesspassengers"])
    return integrity.orphan_counts(build.accepted(typed["crashes"], CRASHES), kids)


def _keyed_verdicts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The verdicts of each kind with the ids alone."""
    return {
        "crashes": crash_verdicts(spark, root, ["collision_id"]),
        "parties": party_verdicts(spark, root, VEHICLE_KEYS),
        "injuredwitnesspassengers": person_verdicts(spark, root, ["collision_id"]),
    }


def orphan_counts(spark: SparkSession, root: str) -> DataFrame:
    typed = _keyed_verdicts(spark, root)
    return _orphan_counts(spark, root, typed | {"parties": stored(typed["parties"], "party-verdicts")})


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    return integrity.orphan_rows(
        build.accepted(crash_verdicts(spark, root), CRASHES), _children(spark, root, with_vehicles=False)
    )


# Collision ids to cut the extracts down to; entries that are not all digits are skipped.
LINKED_SUBSET_IDS = ("1044031", "1004368", "1066794", "1044031", "10x44", " 1004368")


def linked_subset(spark: SparkSession, root: str, ids=LINKED_SUBSET_IDS) -> DataFrame:
    """Cut every kind to ``ids`` and write each kind's records as CSV files per year.

    The cut is staged once in the shared folder; the CSV files and the
    returned rows are both read from it, so the tables are scanned once.
    """
    kinds = {t.name: (src.read_cells(spark, root, t), t.cell_names) for t in (CRASHES, PARTIES, PEOPLE)}
    staged = fresh_path(spark, "linked-subset")
    integrity.linked_subset(kinds, ids).write.mode("errorifexists").parquet(f"{staged}/records")
    subset = spark.read.parquet(f"{staged}/records")
    integrity.write_linked_subset(subset, f"{staged}/csv")
    return subset.drop("source_file")


def published_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    pv = staged_party_verdicts(spark, root)
    return {
        "crashes": build.accepted(crash_verdicts(spark, root), CRASHES),
        "parties": build.accepted(pv, PARTIES),
        "vehicles": _vehicles(spark, root, pv),
        PEOPLE.name: build.accepted(person_verdicts(spark, root), PEOPLE),
    }


# The load time stamped on metadata rows built by the report jobs.
REPORT_LOADED_AT = dt.datetime(2026, 7, 3, 0, 0, 0)


def metadata_table(spark: SparkSession, root: str, loaded_at: dt.datetime = REPORT_LOADED_AT) -> DataFrame:
    # Typed once for the report and the orphans.
    typed = {kind: stored(verdict, f"{kind}-verdicts") for kind, verdict in _keyed_verdicts(spark, root).items()}
    report = provenance.load_report(loadable_files(spark, root), typed)
    return provenance.provenance_log(report, _orphan_counts(spark, root, typed), loaded_at)


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    return integrity.constraint_violations(published_tables(spark, root), metadata_table(spark, root))


# ---------------------------------------------------------------- sources


def source_manifest(spark: SparkSession, root: str) -> DataFrame:
    manifest = mf.source_manifest(src.landed_files(spark, root))
    return mf.require_rows(manifest, f"no collision extract files found under {root}")


def complete_years(spark: SparkSession, root: str) -> DataFrame:
    manifest = source_manifest(spark, root)
    years = mf.complete_years(manifest)
    mf.check_complete_years(manifest, years)
    return years


def loadable_files(spark: SparkSession, root: str) -> DataFrame:
    manifest = source_manifest(spark, root)
    return mf.loadable_files(manifest, complete_years(spark, root))


def source_preflight(spark: SparkSession, root: str) -> DataFrame:
    """Preflight of every landed path, each drop folder, and a missing file per folder."""
    landed = src.landed_files(spark, root)
    folder = mf.parent_folder(F.col("file_path"))
    requested = (
        landed.select(F.col("file_path").alias("path"))
        .unionByName(landed.select(folder.alias("path")))
        .unionByName(landed.select(F.concat(folder, F.lit("/crashes_1999.csv")).alias("path")))
    )
    return mf.source_preflight(requested, landed)


def header_drift(spark: SparkSession, root: str) -> DataFrame:
    landed = src.landed_files(spark, root)
    return mf.header_drift(mf.source_manifest(landed), landed)


# ---------------------------------------------------------------- load report, metadata


def load_report(spark: SparkSession, root: str) -> DataFrame:
    return provenance.load_report(loadable_files(spark, root), _keyed_verdicts(spark, root))


def provenance_log(spark: SparkSession, root: str) -> DataFrame:
    return metadata_table(spark, root)


# ---------------------------------------------------------------- reports


def crash_vehicle_detail(spark: SparkSession, root: str) -> DataFrame:
    t = published_tables(spark, root)
    return reports.crash_vehicle_detail(t["parties"], t["crashes"], t["vehicles"])


def person_party_link(spark: SparkSession, root: str) -> DataFrame:
    return reports.person_party_link(
        build.accepted(person_verdicts(spark, root), PEOPLE), build.accepted(party_verdicts(spark, root), PARTIES)
    )


def link_fanout(spark: SparkSession, root: str) -> DataFrame:
    return reports.link_fanout(build.accepted(party_verdicts(spark, root), PARTIES))


def childless_crashes(spark: SparkSession, root: str) -> DataFrame:
    return reports.childless_crashes(
        build.accepted(crash_verdicts(spark, root), CRASHES), build.accepted(party_verdicts(spark, root), PARTIES)
    )


def vehicles_per_party(spark: SparkSession, root: str) -> DataFrame:
    pv = staged_party_verdicts(spark, root)
    return reports.vehicles_per_party(build.accepted(pv, PARTIES), _vehicles(spark, root, pv))


def time_resolution_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.time_resolution_summary(build.accepted(crash_verdicts(spark, root), CRASHES))


def time_disagreements(spark: SparkSession, root: str) -> DataFrame:
    columns = ["collision_id", "crash_time", "crash_time_merged", "crash_time_description"]
    return reports.time_disagreements(build.accepted(crash_verdicts(spark, root, columns), CRASHES))


def _vehicles_year(spark: SparkSession, root: str) -> DataFrame:
    return reports.vehicles_with_year(
        build_vehicles(spark, root), build.accepted(crash_verdicts(spark, root, ["collision_id", "crash_date"]), CRASHES)
    )


def dictionary_coverage(spark: SparkSession, root: str) -> DataFrame:
    return reports.dictionary_coverage(_vehicles_year(spark, root))


def approx_distinct_spellings(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_spellings(_vehicles_year(spark, root))


TOP_K = 20


def top_spellings(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    return reports.top_spellings(build_vehicles(spark, root), k)


EVIDENCE_K = 3


def alias_evidence(spark: SparkSession, root: str, k: int = EVIDENCE_K) -> DataFrame:
    return reports.alias_evidence(stored(build_vehicles(spark, root), "vehicles"), k)


def two_tone_pairs(spark: SparkSession, root: str) -> DataFrame:
    return reports.two_tone_pairs(build_vehicles(spark, root))


def coordinate_quality(spark: SparkSession, root: str) -> DataFrame:
    return reports.coordinate_quality(build.accepted(crash_verdicts(spark, root), CRASHES))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.column_profile(build.accepted(crash_verdicts(spark, root), CRASHES, lineage=False))


def code_description_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return reports.code_description_conflicts(build.accepted(crash_verdicts(spark, root), CRASHES))


def approx_age_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_age_quantiles(build.accepted(party_verdicts(spark, root), PARTIES))


# ---------------------------------------------------------------- analysis tables


def current_reports(spark: SparkSession, root: str) -> DataFrame:
    return analysis.current_reports(build.accepted(crash_verdicts(spark, root), CRASHES))


def crash_overview(spark: SparkSession, root: str) -> DataFrame:
    kids = _children(spark, root)
    crashes = build.accepted(crash_verdicts(spark, root), CRASHES)
    return analysis.crash_overview(crashes, kids["parties"], kids["vehicles"], kids[PEOPLE.name])


def crash_conditions(spark: SparkSession, root: str) -> DataFrame:
    return analysis.crash_conditions(build.accepted(crash_verdicts(spark, root), CRASHES))


def crash_hotspots(spark: SparkSession, root: str, min_crashes: int = 2) -> DataFrame:
    return analysis.crash_hotspots(build.accepted(crash_verdicts(spark, root), CRASHES), min_crashes)


def suggest_makes(spark: SparkSession, root: str) -> DataFrame:
    return analysis.suggest_makes(stored(build_vehicles(spark, root), "vehicles"))


def injuries_by_make(spark: SparkSession, root: str) -> DataFrame:
    parties = build.parties_with_make(party_verdicts(spark, root), src.make_aliases(spark, root))
    return analysis.injuries_by_make(build.accepted(person_verdicts(spark, root), PEOPLE), parties)


def orphan_rows_by_year(spark: SparkSession, root: str) -> DataFrame:
    crashes = build.accepted(crash_verdicts(spark, root), CRASHES)
    return analysis.orphans_by_year(crashes, _children(spark, root), src.crash_cells(spark, root))


def secondary_crashes(spark: SparkSession, root: str, minutes: int = 120) -> DataFrame:
    return incidents.secondary_crashes(build.accepted(crash_verdicts(spark, root), CRASHES), minutes)


def locate_crashes(spark: SparkSession, root: str) -> DataFrame:
    return incidents.locate_crashes(build.accepted(crash_verdicts(spark, root), CRASHES))


def factor_combinations(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    return incidents.factor_combinations(build.accepted(crash_verdicts(spark, root), CRASHES), n)


def report_revisions(spark: SparkSession, root: str) -> DataFrame:
    return changes.report_revisions(stored(build.accepted(crash_verdicts(spark, root), CRASHES), "crashes"))


def value_shifts(spark: SparkSession, root: str) -> DataFrame:
    crashes = build.accepted(crash_verdicts(spark, root), CRASHES)
    return changes.value_shifts({CRASHES.name: crashes} | _children(spark, root))


# ---------------------------------------------------------------- whole loads and the warehouse
#
# These jobs write under the session's shared folder (spark.checkpoint.dir),
# each into a fresh destination, and return small summaries read back from
# what they published.


def convert_extracts(spark: SparkSession, root: str) -> DataFrame:
    """The whole load into a fresh warehouse; repeated keys are published and reported."""
    dest = fresh_path(spark, "warehouse")
    return conversion.convert_extracts(spark, root, dest, loaded_at=REPORT_LOADED_AT, fail_on_duplicates=False)


def publish_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Publish all tables, metadata and rejects together; returns each table's row count.

    Repeated keys stop the load.
    """
    return conversion.convert_extracts(spark, root, fresh_path(spark, "warehouse"), loaded_at=REPORT_LOADED_AT)


def cluster_tables(spark: SparkSession, root: str) -> DataFrame:
    dest = fresh_path(spark, "clustered")
    # Counted, sampled and written: typed once for all three. Parties are read from their stored verdicts.
    tables = {name: table if name == PARTIES.name else stored(table, name) for name, table in published_tables(spark, root).items()}
    return warehouse.cluster_tables(spark, tables, dest)


def warehouse_catalog(spark: SparkSession, root: str) -> DataFrame:
    dest = fresh_path(spark, "warehouse")
    conversion.convert_extracts(spark, root, dest, loaded_at=REPORT_LOADED_AT, fail_on_duplicates=False)
    return warehouse.warehouse_catalog(spark, dest)


def append_new_year(spark: SparkSession, root: str, year: int = KEY_COLLISION_LOADED_UP_TO + 1) -> DataFrame:
    """Publish the years before ``year``, then publish a copy with ``year`` appended."""
    first = fresh_path(spark, "warehouse")
    conversion.convert_extracts(
        spark, root, first, loaded_at=REPORT_LOADED_AT, fail_on_duplicates=False, up_to_year=year - 1
    )
    return conversion.append_new_year(spark, root, first, fresh_path(spark, "warehouse"), year, REPORT_LOADED_AT)


# ---------------------------------------------------------------- streaming


def _table_path(root: str, table_name: str) -> str:
    return f"{root.rstrip('/')}/{src.CELL_TABLES[table_name]}.parquet"


def streaming_load_monitor(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Current counts per file. Calls with the same ``state`` folder go on where the last one stopped."""
    paths = {t.name: _table_path(root, t.name) for t in (CRASHES, PARTIES, PEOPLE)}
    state = state or fresh_path(spark, "load-monitor")
    return streams.streaming_load_monitor(spark, paths, f"{state}/checkpoint", f"{state}/changes")


def streaming_monthly_crashes(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Crashes per month. Calls with the same ``state`` folder go on where the last one stopped."""
    state = state or fresh_path(spark, "monthly-crashes")
    return streams.streaming_monthly_crashes(
        spark, _table_path(root, "crashes"), f"{state}/checkpoint", f"{state}/changes"
    )
