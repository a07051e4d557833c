"""Files and tables that a job keeps in the shared folder."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow.fs as pafs
from pyspark.sql import DataFrame

from crashlake.session import fresh_path


def locate(path: str) -> tuple[pafs.FileSystem, str]:
    """File system and inner path of a URI; Spark writes local ones with a single slash."""
    return pafs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


@contextmanager
def whole_file(path: str, attempt: int) -> Iterator:
    """A stream whose file appears under ``path`` only when complete.

    A repeated task writes its own attempt and replaces the same file.
    """
    fs, inner = locate(path)
    fs.create_dir(inner.rpartition("/")[0], recursive=True)
    unfinished = f"{inner}.attempt-{attempt}"
    with fs.open_output_stream(unfinished) as out:
        yield out
    fs.move(unfinished, inner)


def stored(table: DataFrame, name: str) -> DataFrame:
    """The table written to the shared folder and read again, which cuts its lineage."""
    path = fresh_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
