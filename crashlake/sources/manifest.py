"""Finding and checking the landed extract files.

The landing listing (one row per file: id, full path, size, first bytes,
header line) is the manifest's input. Everything here is a DataFrame job
over that listing; only gate failures raise, and they name every problem
at once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.contract import KIND_TABLES, KINDS, normalize_header
from crashlake.functions.cells import WS_CLASS
from crashlake.session import fresh_path

KIND_PATTERN = "|".join(KINDS)
# <kind>_<YYYY>.csv or .csv.gz, compared without regard to case.
EXTRACT_NAME = rf"^(?i)({KIND_PATTERN})_([0-9]{{4}})\.csv(\.gz)?$"
DROP_FOLDER = r"^drop-"
#: Problems named in an error message; the table it points to has them all.
EXAMPLES = 10


class SourceError(RuntimeError):
    """Raised when the landed inputs cannot be loaded as asked."""


def base_name(path: F.Column) -> F.Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def parent_folder(path: F.Column) -> F.Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def name_year(path: F.Column) -> F.Column:
    """Year from a '_YYYY' just before the first dot of the base name, else NULL."""
    y = F.regexp_extract(base_name(path), r"^[^.]*_([0-9]{4})\.", 1)
    return F.when(y != "", y.cast("int"))


def _name_kind(path: F.Column) -> tuple[F.Column, F.Column, F.Column]:
    name = base_name(path)
    matches = name.rlike(EXTRACT_NAME)
    kind = F.when(matches, F.lower(F.regexp_extract(name, EXTRACT_NAME, 1)))
    year = F.when(matches, F.regexp_extract(name, EXTRACT_NAME, 2).cast("int"))
    return matches, kind, year


def source_manifest(landed: DataFrame, folders: str = DROP_FOLDER) -> DataFrame:
    """Landed files that are collision extracts lying directly in a folder whose name matches ``folders``."""
    path = F.col("file_path")
    matches, kind, year = _name_kind(path)
    folder_name = base_name(parent_folder(path))
    return landed.where(matches & folder_name.rlike(folders)).select(
        "file_id",
        "file_path",
        kind.alias("kind"),
        year.alias("year"),
        F.lower(path).endswith(".gz").alias("compressed"),
        "size_bytes",
    )


def require_rows(df: DataFrame, message: str) -> DataFrame:
    if df.isEmpty():
        raise SourceError(message)
    return df


def fail_on_any(problems: DataFrame, message: str, error: type[Exception] = SourceError) -> None:
    """Raise if there are problems: the message gives their number, examples, and the table that lists them all."""
    if problems.isEmpty():
        return
    path = fresh_path(problems.sparkSession, "problems")
    problems.write.parquet(path)
    listed = problems.sparkSession.read.parquet(path)
    examples = "; ".join(" ".join(map(str, row)) for row in listed.limit(EXAMPLES).collect())
    raise error(f"{message}: {examples} ({listed.count()} in all, listed in {path})")


def complete_years(manifest: DataFrame) -> DataFrame:
    """Per drop folder and year: whether all three kinds landed, and which are missing."""
    order = F.array(*[F.lit(k) for k in KINDS])
    groups = manifest.groupBy(parent_folder(F.col("file_path")).alias("folder"), "year").agg(
        F.collect_set("kind").alias("_kinds"), F.count(F.lit(1)).alias("files")
    )
    missing = F.filter(order, lambda k: ~F.array_contains(F.col("_kinds"), k))
    return groups.select(
        "folder",
        F.col("year").cast("int"),
        (F.size(missing) == 0).alias("complete"),
        missing.alias("missing"),
        F.col("files").cast("bigint"),
    )


def check_complete_years(manifest: DataFrame, years: DataFrame) -> None:
    """Fail on two files of one kind, folder and year, or on a folder with no complete year."""
    groups = manifest.groupBy(parent_folder(F.col("file_path")).alias("folder"), "year", "kind").count()
    fail_on_any(groups.where("count > 1").drop("count"), "more than one file of a kind for one year")
    folders = years.groupBy("folder").agg(F.bool_or("complete").alias("any"))
    fail_on_any(folders.where("NOT any").select("folder"), "no complete year in")


def loadable_files(manifest: DataFrame, years: DataFrame) -> DataFrame:
    """Manifest rows of complete folder-years: the files later jobs load."""
    keyed = manifest.withColumn("folder", parent_folder(F.col("file_path")))
    complete = years.where("complete").select("folder", "year")
    # One row per drop folder and year: it grows with the landing, so AQE
    # chooses a broadcast from its measured size rather than a fixed hint.
    return keyed.join(complete, ["folder", "year"], "left_semi").drop("folder")


def _ancestors(path: F.Column) -> F.Column:
    """Every proper parent folder of a path ('/a/b/c.csv' -> ['/a', '/a/b'])."""
    parts = F.split(path, "/")
    n = F.size(parts)
    idx = F.sequence(F.lit(1), n - 1)
    return F.filter(
        F.transform(idx, lambda i: F.array_join(F.slice(parts, 1, i), "/")),
        lambda p: p != "",
    )


def source_preflight(requested: DataFrame, landed: DataFrame) -> DataFrame:
    """Status of each distinct requested path: ok, empty, directory or missing.

    ``requested`` has one string column ``path``. Comparison is exact.
    """
    paths = requested.select("path").where(F.col("path").isNotNull()).distinct()
    files = landed.select(F.col("file_path").alias("path"), "size_bytes")
    folders = landed.select(F.explode(_ancestors(F.col("file_path"))).alias("path")).distinct().withColumn(
        "is_dir", F.lit(True)
    )
    joined = paths.join(files, "path", "left").join(folders, "path", "left")
    matches, kind, _ = _name_kind(F.col("path"))
    status = (
        F.when(F.col("size_bytes") > 0, F.lit("ok"))
        .when(F.col("size_bytes").isNotNull(), F.lit("empty"))
        .when(F.col("is_dir"), F.lit("directory"))
        .otherwise(F.lit("missing"))
    )
    return joined.select(
        "path", status.alias("status"), kind.alias("kind"), name_year(F.col("path")).alias("year")
    )


def requested_paths(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    return spark.createDataFrame([(p,) for p in paths], "path string")


def check_preflight(report: DataFrame) -> None:
    bad = report.where(F.col("status") != "ok").orderBy("path").collect()
    if bad:
        raise SourceError("cannot load: " + "; ".join(f"{r['path']} ({r['status']})" for r in bad))


def normalized_headers(header_line: F.Column) -> F.Column:
    """Header cells with whitespace runs collapsed to one space, stripped and lower-cased."""
    cells = F.split(header_line, ",")
    return F.transform(
        cells,
        lambda c: F.lower(F.btrim(F.regexp_replace(c, f"[{WS_CLASS}]+", " "), F.lit(" "))),
    )


def contract_headers(spark: SparkSession) -> DataFrame:
    """The normalized header set that the contract declares for each kind."""
    rows = [(kind, sorted({normalize_header(h) for h in table.headers})) for kind, table in KIND_TABLES.items()]
    return spark.createDataFrame(rows, "kind string, _declared array<string>")


def header_drift(manifest: DataFrame, landed: DataFrame, declared: DataFrame | None = None) -> DataFrame:
    """Files whose header row does not match the declared header set of their kind.

    Without ``declared``, the declared set of a kind is the normalized header
    set most of its files share. The first problem wins: empty_file,
    repeated_header, unknown_headers, missing_headers. ``detail`` lists
    offending headers.
    """
    files = manifest.join(landed.select("file_id", "header_line"), "file_id", "left")
    empty = (F.col("size_bytes") == 0) | F.col("header_line").isNull()
    heads = files.withColumn("_h", F.when(~empty, normalized_headers(F.col("header_line"))))
    heads = heads.withColumn("_set", F.array_sort(F.array_distinct("_h")))
    mostly = (
        heads.where(F.col("_h").isNotNull())
        .groupBy("kind", "_set")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("kind")
        .agg(F.max_by("_set", F.struct("n", F.col("_set").cast("string"))).alias("_declared"))
    )
    # One declared header set per kind (three rows at most), so it is broadcast.
    checked = heads.join(F.broadcast(mostly if declared is None else declared), "kind", "left")
    repeated = F.array_sort(
        F.array_distinct(
            F.filter("_h", lambda h: F.size(F.filter("_h", lambda x: x == h)) > 1)
        )
    )
    unknown = F.array_sort(F.array_except("_set", "_declared"))
    missing = F.array_sort(F.array_except("_declared", "_set"))
    problem = (
        F.when(empty, F.lit("empty_file"))
        .when(F.size(repeated) > 0, F.lit("repeated_header"))
        .when(F.size(unknown) > 0, F.lit("unknown_headers"))
        .when(F.size(missing) > 0, F.lit("missing_headers"))
    )
    detail = (
        F.when(empty, F.array().cast("array<string>"))
        .when(F.size(repeated) > 0, repeated)
        .when(F.size(unknown) > 0, unknown)
        .otherwise(missing)
    )
    return checked.select("file_id", "file_path", "kind", problem.alias("problem"), detail.alias("detail")).where(
        F.col("problem").isNotNull()
    )
