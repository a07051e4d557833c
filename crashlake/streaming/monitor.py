"""Streaming jobs over arriving extract records.

Records are read as file streams. Typing is stateless, so the same verdict
expressions as the batch load apply per micro-batch. Stateful counts live
in Spark's state store, keyed and checkpointed, and each micro-batch writes
only the keys it changed (update mode) to a folder named by its batch id.
The current answer is the latest row per key across those folders, so a
restart from the checkpoint neither loses nor double counts a record: a
replayed batch rewrites its own folder with the same content.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlake.contract import CRASHES, SOURCE_TABLES, Table
from crashlake.plans.typing import verdicts


def stream_path(path: str) -> str:
    """A file-stream path for a table path (a single file is matched by a glob)."""
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(stream_path(path))


def _changelog_sink(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return write


def run_update_stream(agg: DataFrame, checkpoint: str, out: str) -> None:
    """Run an aggregation until the sources have nothing new, logging changed keys per batch."""
    query = (
        agg.writeStream.outputMode("update")
        .foreachBatch(_changelog_sink(out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest(spark: SparkSession, out: str, keys: Sequence[str]) -> DataFrame:
    """The newest logged row of each key across all batches."""
    log = spark.read.parquet(out)
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return log.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch")


def load_counts_stream(streams: dict[str, DataFrame]) -> DataFrame:
    """Per-file records read and skipped, over record streams of each kind."""
    parts = None
    for name, df in streams.items():
        table = next(t for t in SOURCE_TABLES if t.name == name)
        v = verdicts(df, table).select("file_id", "status")
        parts = v if parts is None else parts.unionByName(v)
    return parts.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_if(F.col("status") != "ok").alias("rows_skipped")
    )


def streaming_load_monitor(
    spark: SparkSession, paths: dict[str, str], checkpoint: str, out: str, max_files: int | None = None
) -> DataFrame:
    """Keep per-file read, loaded and skipped counts current as records arrive.

    ``paths`` maps each table name (crashes, parties,
    injured_witness_passengers) to its record source.
    """
    streams = {name: read_stream(spark, p, max_files) for name, p in paths.items()}
    run_update_stream(load_counts_stream(streams), checkpoint, out)
    counts = latest(spark, out, ["file_id"])
    return counts.select(
        "file_id",
        F.col("rows_read").cast("bigint"),
        (F.col("rows_read") - F.col("rows_skipped")).cast("bigint").alias("rows_loaded"),
        F.col("rows_skipped").cast("bigint"),
    )


def monthly_state_stream(crash_records: DataFrame, table: Table = CRASHES) -> DataFrame:
    """Per (month, collision id): killed of the id's first record in that month."""
    accepted = verdicts(crash_records, table).where(F.col("status") == "ok")
    return accepted.groupBy(F.trunc("crash_date", "month").alias("month"), "collision_id").agg(
        F.min_by("number_killed", F.struct("file_id", "record_no")).alias("killed")
    )


def streaming_monthly_crashes(
    spark: SparkSession, crash_path: str, checkpoint: str, out: str, max_files: int | None = None
) -> DataFrame:
    """Accepted crashes per calendar month, late records included; equals the batch answer."""
    state = monthly_state_stream(read_stream(spark, crash_path, max_files))
    run_update_stream(state, checkpoint, out)
    per_id = latest(spark, out, ["month", "collision_id"])
    return per_id.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("crashes"), F.sum("killed").cast("bigint").alias("killed")
    )


def monthly_crashes_batch(crashes: DataFrame) -> DataFrame:
    """The same answer computed in batch from the crashes table (with lineage)."""
    w = Window.partitionBy("month", "collision_id").orderBy("file_id", "record_no")
    firsts = (
        crashes.withColumn("month", F.trunc("crash_date", "month"))
        .withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
    )
    return firsts.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("crashes"), F.sum("number_killed").cast("bigint").alias("killed")
    )
