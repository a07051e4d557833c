"""The whole load: landed extracts to a published, typed and audited warehouse.

Order of work, with the gates that stop a load before anything is
published:

1. list the landed extract files and keep the complete folder-years
   (fails on doubled files or a folder with no complete year);
2. check every file's header row (fails on any drift);
3. type each kind's records once and write that verdict frame to the work
   folder, which cuts lineage so every later step (tables, rejects, counts,
   gates) reads it instead of re-typing, and so a lost executor only costs
   its own partitions;
4. build the tables, the rejects and the per-file report; count orphans;
5. fail on repeated keys, and in strict mode on any defective record;
6. publish all tables and metadata with one rename.

A new year is added to a published warehouse in the same way. Its records whose
key is loaded already become rejects before step 4, so tables, vehicles, counts
and metadata all leave them out.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.contract import CRASHES, KIND_TABLES, PARTIES, PEOPLE, VEHICLES, Table
from crashlake.operators import integrity, provenance
from crashlake.operators.rejects import (
    StrictLoadError,
    child_group_rejects,
    invalid_rows,
    ragged_rows,
    rejects_table,
    strict_gate,
)
from crashlake.plans import build
from crashlake.plans.typing import error_struct_sql, verdicts
from crashlake.plans.warehouse import _Fs, open_warehouse, publish_warehouse, with_columns
from crashlake.session import shared_dir
from crashlake.sources import manifest as mf
from crashlake.sources import tables as src


#: Why a record with a known key is rejected.
KEY_LOADED = "key_already_loaded"


class GateError(RuntimeError):
    """Raised when a gate refuses the load; nothing is published."""


def staged_verdicts(spark: SparkSession, root: str, files: DataFrame, work: str) -> dict[str, DataFrame]:
    """Type every kind once, restricted to the loadable files, and keep it in the work folder."""
    out = {}
    # An id for each file: few, while a shuffle by file would move every record, to as many tasks as there are files.
    ids = F.broadcast(files.select("file_id"))
    for kind, table in KIND_TABLES.items():
        cells = src.read_cells(spark, root, table).join(ids, "file_id", "left_semi")
        path = f"{work}/verdicts/{kind}"
        verdicts(cells, table).write.mode("errorifexists").parquet(path)
        out[kind] = spark.read.parquet(path)
    return out


def refuse_loaded(verdict: DataFrame, table: Table, loaded: DataFrame) -> DataFrame:
    """Reject accepted records whose key is in ``loaded`` or in an earlier record of the verdicts.

    The first record of each new key is found by an aggregation and matched by
    its place in its file, so a key with very many records burdens no task.
    """
    key = table.key[0]
    firsts = verdict.where("status = 'ok'").groupBy(key).agg(F.min(F.struct("file_id", "record_no")).alias("at"))
    new = firsts.join(loaded.select(key).hint("merge"), key, "left_anti").select("at.*", F.lit(True).alias("_new"))
    refused = F.expr("status = 'ok' AND _new IS NULL")
    error = F.expr(error_struct_sql(key, f"'{KEY_LOADED}'", f"CAST({key} AS string)"))
    marked = verdict.join(new.hint("merge"), ["file_id", "record_no"], "left").withColumn("_refused", refused)
    if "vehicle_error" in verdict.columns:
        marked = marked.withColumn("vehicle_error", F.when(~F.col("_refused"), F.col("vehicle_error")))
    return (
        marked.withColumn("error", F.when(F.col("_refused"), error).otherwise(F.col("error")))
        .withColumn("status", F.when(F.col("_refused"), "row").otherwise(F.col("status")))
        .select(*verdict.columns)
    )


def load_tables(
    spark: SparkSession,
    root: str,
    work: str,
    strict: bool,
    loaded_at: dt.datetime,
    files: DataFrame | None = None,
    fail_on_duplicates: bool = True,
    loaded: dict[str, DataFrame] | None = None,
    manifest: DataFrame | None = None,
    headers: DataFrame | None = None,
) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """Typed tables (with lineage), rejects and report of the loadable files, gates applied.

    With ``fail_on_duplicates`` off, repeated keys are published as they
    are and left for ``duplicate_keys`` to report instead of failing the load.
    ``loaded`` holds the tables that the new ones will be added to.
    ``manifest`` and ``headers`` replace the manifest of the landed files and
    the header sets that their files mostly share.
    """
    landed = src.landed_files(spark, root)
    if manifest is None:
        manifest = mf.require_rows(mf.source_manifest(landed), f"no collision extract files under {root}")
    if files is None:
        years = mf.complete_years(manifest)
        mf.check_complete_years(manifest, years)
        files = mf.loadable_files(manifest, years)
    drift = mf.header_drift(manifest, landed, headers).join(files.select("file_id"), "file_id", "left_semi")
    mf.fail_on_any(drift.select("file_path", "problem", "detail"), "header drift", GateError)

    v = staged_verdicts(spark, root, files, work)
    for kind, table in KIND_TABLES.items() if loaded else ():
        path = f"{work}/new/{kind}"
        refuse_loaded(v[kind], table, loaded[table.name]).write.parquet(path)
        v[kind] = spark.read.parquet(path)
    pv = v["parties"]
    tables = {
        "crashes": build.accepted(v["crashes"], CRASHES),
        "parties": build.accepted(pv, PARTIES),
        "vehicles": build.build_vehicles(pv, src.make_aliases(spark, root), src.color_aliases(spark, root), lineage=True),
        PEOPLE.name: build.accepted(v["injuredwitnesspassengers"], PEOPLE),
    }
    ragged = None
    invalid = None
    for kind, table in KIND_TABLES.items():
        r = ragged_rows(v[kind], table)
        i = invalid_rows(v[kind], table)
        ragged = r if ragged is None else ragged.unionByName(r)
        invalid = i if invalid is None else invalid.unionByName(i)
    rejects = rejects_table(ragged, invalid, child_group_rejects(pv))

    dups = None
    for name, table in (("crashes", CRASHES), ("parties", PARTIES), (PEOPLE.name, PEOPLE), ("vehicles", VEHICLES)):
        d = integrity.duplicate_keys(tables[name], name, table.key)
        dups = d if dups is None else dups.unionByName(d)
    if fail_on_duplicates:
        mf.fail_on_any(dups.select("table_name", "key_value", "rows"), "repeated keys", GateError)
    if strict:
        first = strict_gate(rejects).collect()
        if first:
            r = first[0]
            raise StrictLoadError(f"{r['source_file']} record {r['record_no']}: {r['scope']} {r['reason']}")

    keys = {name: df.select("collision_id") for name, df in tables.items()}
    if loaded:
        keys = {name: df.union(loaded[name].select("collision_id")) for name, df in keys.items()}
    orphans = integrity.orphan_counts(keys.pop("crashes"), {name: keys[name] for name in ("parties", "vehicles", PEOPLE.name)})
    report = provenance.load_report(files.select("file_id", "file_path", "kind"), v)
    metadata = provenance.provenance_log(report, orphans, loaded_at)
    tables["metadata"] = metadata
    return tables, rejects, report


def convert_extracts(
    spark: SparkSession,
    root: str,
    dest: str,
    strict: bool = False,
    loaded_at: dt.datetime | None = None,
    fail_on_duplicates: bool = True,
    up_to_year: int | None = None,
    paths: Sequence[str] | None = None,
) -> DataFrame:
    """Load every complete year under ``root`` (or those up to ``up_to_year``) and
    publish it at ``dest``; returns the row count of each published table.

    With ``paths``, only those extract files are loaded: every requested
    path is checked first, and the load refuses to start if any is missing,
    a folder or empty, naming all of them at once.
    """
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    work = f"{shared_dir(spark)}/convert-work-{uuid.uuid4().hex}"
    fs = _Fs(spark, work)
    files = None
    if paths is not None:
        landed = src.landed_files(spark, root)
        requested = mf.requested_paths(spark, paths)
        mf.check_preflight(mf.source_preflight(requested, landed))
        manifest = mf.source_manifest(landed)
        files = manifest.join(requested.withColumnRenamed("path", "file_path").distinct(), "file_path", "left_semi")
        mf.require_rows(files, "none of the requested paths is a collision extract file")
    elif up_to_year is not None:
        manifest = mf.source_manifest(src.landed_files(spark, root))
        years = mf.complete_years(manifest)
        mf.check_complete_years(manifest, years)
        files = mf.loadable_files(manifest, years).where(F.col("year") <= up_to_year)
    try:
        tables, rejects, _ = load_tables(
            spark, root, work, strict, loaded_at, files=files, fail_on_duplicates=fail_on_duplicates
        )
        published = {name: with_columns(df, name) for name, df in tables.items()}
        published["rejects"] = rejects
        counts = publish_warehouse(spark, published, dest)
        return spark.createDataFrame(counts.collect(), counts.schema)
    finally:
        if fs.exists(work):
            fs.delete(work)


def append_new_year(
    spark: SparkSession,
    root: str,
    existing: str,
    dest: str,
    year: int,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Add one new year's files to a published warehouse; ``dest`` becomes the warehouse of all years.

    Only the new rows are written. ``dest`` refers to the files of
    ``existing``, which stays readable as it was. An incoming record whose key
    is loaded already, or came in an earlier record, is refused: it goes to the
    rejects with reason 'key_already_loaded', and a refused party adds no
    vehicles. Orphans are counted anew over all years. Returns per table the
    rows before, added and refused.
    """
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    old = open_warehouse(spark, existing)
    manifest = mf.source_manifest(src.landed_files(spark, root))
    files = mf.loadable_files(manifest, mf.complete_years(manifest)).where(F.col("year") == year)
    mf.require_rows(files, f"no complete year {year} under {root}")
    work = f"{shared_dir(spark)}/append-work-{uuid.uuid4().hex}"
    fs = _Fs(spark, work)
    try:
        new, rejects, _ = load_tables(spark, root, work, False, loaded_at, files=files, loaded=old)
        out = {name: with_columns(df, name) for name, df in new.items()}
        out["metadata"] = old["metadata"].where("record_type != 'orphan_count'").unionByName(out["metadata"])
        out["rejects"] = rejects
        added = {row["table_name"]: row["rows"] for row in publish_warehouse(spark, out, dest, extends=existing).collect()}
        refused = {
            row["table_name"]: row["count"]
            for row in rejects.where(F.col("reason") == KEY_LOADED).groupBy("table_name").count().collect()
        }
        summary = [(t.name, old[t.name].count(), added[t.name], refused.get(t.name, 0)) for t in (CRASHES, PARTIES, PEOPLE, VEHICLES)]
        return spark.createDataFrame(summary, "table_name string, rows_before bigint, rows_added bigint, rows_refused bigint")
    finally:
        if fs.exists(work):
            fs.delete(work)
