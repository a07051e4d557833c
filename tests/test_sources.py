"""Explicit-file loads, the preflight that guards them, and the linked-subset files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crashlake.contract import CRASHES, PARTIES, PEOPLE, cell_name
from crashlake.operators import integrity
from crashlake.plans.convert import convert_extracts
from crashlake.sources import manifest as mf
from crashlake.sources import tables as src
from tests.helpers import cells


def test_preflight_names_every_bad_path(spark, small_root, scratch):
    landed = src.landed_files(spark, small_root)
    good = mf.source_manifest(landed).where("size_bytes > 0").orderBy("file_id").first()["file_path"]
    folder = good.rsplit("/", 1)[0]
    missing = f"{folder}/crashes_1999.csv"
    with pytest.raises(mf.SourceError) as err:
        convert_extracts(spark, small_root, str(scratch / "warehouse"), paths=[good, missing, folder, missing])
    message = str(err.value)
    assert f"{missing} (missing)" in message
    assert f"{folder} (directory)" in message
    assert f"{good} (" not in message
    assert not (scratch / "warehouse").exists()


def test_explicit_files_load_only_those(spark, small_root, scratch):
    landed = src.landed_files(spark, small_root)
    manifest = mf.source_manifest(landed)
    years = mf.complete_years(manifest)
    drifted = mf.header_drift(manifest, landed).select("file_id")
    files = mf.loadable_files(manifest, years).join(drifted, "file_id", "left_anti")
    files = files.withColumn("folder", mf.parent_folder(F.col("file_path")))
    clean = files.groupBy("folder", "year").agg(F.count(F.lit(1)).alias("n")).where("n = 3").orderBy("folder", "year").first()
    chosen = files.where((F.col("folder") == clean["folder"]) & (F.col("year") == clean["year"]))
    paths = [r["file_path"] for r in chosen.collect()]
    ids = {r["file_id"] for r in chosen.collect()}
    counts = {r["table_name"]: r["rows"] for r in convert_extracts(spark, small_root, str(scratch / "wh"), paths=paths).collect()}
    crash_records = src.crash_cells(spark, small_root).where(F.col("file_id").isin(list(ids))).count()
    assert 0 < counts["crashes"] <= crash_records


def test_linked_subset_writes_each_kind_per_year(spark, scratch):
    crash = cells(
        spark, CRASHES,
        [{"collision_id": " 100", "sketch_desc": 'a "b", c'}, {"collision_id": "200"}],
        source="/landing/drop-1/crashes_2020.csv",
    )
    party = cells(spark, PARTIES, [{"party_id": "1", "collision_id": "100"}], file_id=2,
                  source="/landing/drop-2/parties_2021.csv")
    person = cells(spark, PEOPLE, [{"collision_id": "300"}], file_id=3)
    kinds = {t.name: (df, t.cell_names) for t, df in ((CRASHES, crash), (PARTIES, party), (PEOPLE, person))}
    subset = integrity.linked_subset(kinds, ["100", "100", "1x0"])
    assert sorted(r["table_name"] for r in subset.collect()) == ["crashes", "parties"]
    integrity.write_linked_subset(subset, str(scratch / "csv"))
    written = spark.read.text(str(scratch / "csv")).collect()
    assert {(r["table_name"], r["year"]) for r in written} == {("crashes", 2020), ("parties", 2021)}
    sketch = next(h for h in CRASHES.headers if cell_name(h) == "sketch_desc")
    # The header row lets any CSV reader find the columns by name.
    read = spark.read.csv(str(scratch / "csv/table_name=crashes"), header=True, escape='"', ignoreLeadingWhiteSpace=False).collect()
    assert [(r["Collision Id"], r[sketch]) for r in read] == [(" 100", 'a "b", c')]
