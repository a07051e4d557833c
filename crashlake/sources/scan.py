"""Reading landed extract files.

Files are read in blocks by many tasks each (``crashlake.sources.blocks``),
which is exact where Spark's CSV source is not: compression is decided by the
first two bytes, not the name; bad UTF-8 is handled by an explicit policy
(fail, drop the bytes, or write U+FFFD); every record keeps its ordinal and
true field count; and cells are bound to columns by header name, so files
that order their columns differently union correctly.

Nothing of a file passes through the driver; only per-record rows leave
the task, and lineage cuts or joins downstream are ordinary Spark work.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from crashlake.contract import KIND_TABLES, Table
from crashlake.session import ship_library, stored
from crashlake.sources import blocks


class ScanError(RuntimeError):
    """Raised when files cannot be read under the chosen policy."""


def _open(path: str) -> pa.NativeFile:
    return blocks.open_file(path)


def _with_sizes(files: DataFrame) -> DataFrame:
    """``files`` (file_id, file_path) with ``size_bytes``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = []
            for path in batch.column("file_path").to_pylist():
                with _open(path) as file:
                    sizes.append(file.size())
            yield pa.record_batch([*batch.columns, pa.array(sizes, pa.int64())], names=[*batch.schema.names, "size_bytes"])

    ship_library(files.sparkSession)
    return files.select("file_id", "file_path").mapInArrow(run, "file_id long, file_path string, size_bytes long")


def scan_extracts(files: DataFrame, table: Table, policy: str = "strict", block_bytes: int = blocks.BLOCK_BYTES) -> DataFrame:
    """Records bound to the table's cell columns by header name, with lineage.

    A blank line is not a record. The scan fails on a record that can't be
    read, which one with bad UTF-8 is under the 'strict' policy, and names the
    first such file (by id) and record. The files are read once.
    """
    if policy not in blocks.POLICIES:
        raise ValueError(f"unknown bad-UTF-8 policy {policy!r}; use one of {', '.join(blocks.POLICIES)}")
    kind = next(k for k, t in KIND_TABLES.items() if t is table)
    sized = stored(_with_sizes(files), "file-sizes")
    records = stored(blocks.read_extracts(sized, kind, policy, block_bytes, keep_blank=False), "scanned-records")
    for row in records.where("problem IS NOT NULL").orderBy("file_id", "record_no").limit(1).collect():
        raise ScanError(f"cannot read record {row['record_no']} of file {row['file_id']}: {row['problem']}")
    return records.withColumn("field_count", records["field_count"].cast("int")).drop("problem")
