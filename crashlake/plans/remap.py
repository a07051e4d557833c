"""Putting revised make and colour dictionaries into effect in a published warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.contract import VEHICLES
from crashlake.functions.dictionary import standardize_colors, standardize_makes
from crashlake.plans import versions
from crashlake.session import stored
from crashlake.sources.manifest import name_year

#: For each field, the raw column and the columns that hold its names.
FIELDS = {"make": ("make_raw", ("make",)), "color": ("color_raw", ("color", "color_secondary"))}
NAMES = [name for _, names in FIELDS.values() for name in names]


def renamed(rows: DataFrame, make_aliases: DataFrame, color_aliases: DataFrame) -> DataFrame:
    """The rows with the names that the dictionaries give their raw makes and colours."""
    raw = standardize_makes(rows.drop(*NAMES), "make_raw", make_aliases)
    return standardize_colors(raw, "color_raw", color_aliases).select(*rows.columns)


def _changed_spellings(vehicles: DataFrame, make_aliases: DataFrame, color_aliases: DataFrame) -> DataFrame:
    """Spellings per file year whose names change, with the number of vehicles.

    Vehicles are counted per spelling first, so only spellings are looked up.
    """

    def names(columns: tuple[str, ...]) -> F.Column:
        return F.array_compact(F.array(*columns))

    out = None
    year = name_year(F.col("source_file")).alias("year")
    for field, (raw, columns) in FIELDS.items():
        counted = vehicles.groupBy(year, raw, names(columns).alias("old_names")).agg(F.count("*").alias("vehicles"))
        looked_up = standardize_makes(counted, raw, make_aliases) if field == "make" else standardize_colors(counted, raw, color_aliases)
        part = looked_up.select("year", F.lit(field).alias("field"), F.col(raw).alias("raw_value"), "old_names", names(columns).alias("new_names"), "vehicles")
        out = part if out is None else out.union(part)
    return out.where("old_names != new_names")


def remap_vehicles(spark: SparkSession, dest: str, make_aliases: DataFrame, color_aliases: DataFrame) -> DataFrame:
    """Publish a version whose vehicles carry the dictionaries' names, and list every spelling whose names changed.

    Only file years that hold such a spelling are written anew. The other
    years and tables keep their files. Without any change there is no new
    version.
    """
    before = versions.latest(spark, dest)
    vehicles = versions.open_version(spark, dest, before)[VEHICLES.name]
    changed = stored(_changed_spellings(vehicles, make_aliases, color_aliases), "changed-spellings")
    years = [row["year"] for row in changed.select("year").distinct().collect()]  # one for each file year at most
    if years:
        listed = versions.listed(spark, dest, before)
        folders = {str(y) if y is not None else versions.NO_YEAR for y in years}
        affected = spark.read.parquet(*(f"{dest}/{f}" for y, f in listed[VEHICLES.name].items() if y in folders))
        # Counted, sampled and written: looked up once for all three.
        rows = stored(renamed(affected, make_aliases, color_aliases), "renamed-vehicles")
        written = versions.write_years(spark, dest, {VEHICLES.name: rows})
        versions.commit(spark, dest, listed | {VEHICLES.name: listed[VEHICLES.name] | written[VEHICLES.name]}, before)
    return changed.groupBy("field", "raw_value", "old_names", "new_names").agg(F.sum("vehicles").alias("vehicles"))
