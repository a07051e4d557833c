"""Reading the landed tables.

A landing root holds one Parquet dataset per table: the extract records of
each kind already split into string cells (``crash_cells``, ``party_cells``,
``person_cells``), the listing of landed files (``landed_files``) and the
alias dictionaries (``make_aliases``, ``color_aliases``, ``canonical_names``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlake.contract import CRASHES, PARTIES, PEOPLE, Table

CELL_TABLES = {"crashes": "crash_cells", "parties": "party_cells", "injured_witness_passengers": "person_cells"}
LINEAGE = ("file_id", "source_file", "record_no", "field_count")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_cells(spark: SparkSession, root: str, table: Table) -> DataFrame:
    """The raw records of one kind: lineage columns plus one string per header."""
    return read_table(spark, root, CELL_TABLES[table.name])


def crash_cells(spark: SparkSession, root: str) -> DataFrame:
    return read_cells(spark, root, CRASHES)


def party_cells(spark: SparkSession, root: str) -> DataFrame:
    return read_cells(spark, root, PARTIES)


def person_cells(spark: SparkSession, root: str) -> DataFrame:
    return read_cells(spark, root, PEOPLE)


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_files")


def make_aliases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "make_aliases")


def color_aliases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "color_aliases")


def canonical_names(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "canonical_names")
