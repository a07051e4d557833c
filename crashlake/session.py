"""Spark session and shared-folder helpers."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def get_session(master: str | None = None, app: str = "crashlake", partitions: int | None = None) -> SparkSession:
    """A session tuned for the load: AQE on, UI off, UTC, Arrow batches."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and staging.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when neither is set, as in a local test session, a fresh local
    folder is made and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    local = tempfile.mkdtemp(prefix="crashlake-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared folder and read again, which cuts their lineage."""
    path = fresh_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Python functions run by ``mapInArrow`` refer to this package by name, so
    every worker must be able to import it. Where it is not installed on the
    executors, a zip of the package is written once per application to the
    shared folder and registered with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    target = f"{fresh_path(spark, 'library')}.zip"
    local = target.removeprefix("file:")
    if "://" in local:
        staged = Path(tempfile.mkdtemp(prefix="crashlake-library-")) / "crashlake.zip"
    else:
        staged = Path(local)
        staged.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(staged, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in sorted(package.rglob("*")):
            if path.is_file() and path.suffix in (".py", ".sql"):
                zf.write(path, Path(package.name) / path.relative_to(package))
    if str(staged) != local:
        fs_path = spark._jvm.org.apache.hadoop.fs.Path(target)
        fs = fs_path.getFileSystem(sc._jsc.hadoopConfiguration())
        fs.copyFromLocalFile(spark._jvm.org.apache.hadoop.fs.Path(str(staged)), fs_path)
    sc.addPyFile(target)
    _SHIPPED.add(app)
