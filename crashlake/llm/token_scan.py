"""Count tokens per document in flat token files that have no index.

Such a file is a run of fixed-width ids in which one id ends each document.
Files are cut into blocks that tasks search on their own. A document may
begin in one block and end in another, so a prefix scan over the blocks'
short summaries (separators in it, place of the last one) gives each block
the number of documents before it and the place where its first one began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlake.llm.files import locate, stored
from crashlake.session import ship_library

BLOCK_IDS = 1 << 20


def document_tokens(files: DataFrame, end_id: int, dtype: str = "<u2", block_ids: int = BLOCK_IDS) -> DataFrame:
    """One row for each document: ``path``, ``doc_no`` from 0, ``start`` and ``n_tokens`` without the end id.

    ``files`` holds ``path`` and ``length`` in bytes. Ids after the last
    separator count as a document too, if there are any. An empty file has no
    documents; two separators in a row enclose an empty one. Bytes that do
    not fill a whole id raise an error.
    """
    ship_library(files.sparkSession)
    width = np.dtype(dtype).itemsize

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if row["length"] % width:
                    raise ValueError(f"{row['path']} ends within an id")
                fs, inner = locate(row["path"])
                first = row["block"] * block_ids
                with fs.open_input_file(inner) as f:
                    ids = np.frombuffer(f.read_at(block_ids * width, first * width), dtype)
                ends = np.flatnonzero(ids == end_id) + first
                total = row["length"] // width
                if first + len(ids) == total and ids[-1] != end_id:
                    ends = np.append(ends, total)  # the end of the file ends the last document
                yield pa.record_batch(
                    {
                        "path": [row["path"]],
                        "block": [row["block"]],
                        "n_ends": [len(ends)],
                        "last_end": pa.array([int(ends[-1]) if len(ends) else None], pa.int64()),
                        "ends": pa.array([ends.astype(np.int64)], pa.list_(pa.int64())),
                    }
                )

    last_block = F.floor((F.col("length") - 1) / (block_ids * width))
    blocks = files.where("length > 0").select(
        "path", "length", F.explode(F.sequence(F.lit(0).cast("long"), last_block)).alias("block")
    )
    summary = "path string, block long, n_ends long, last_end long, ends array<long>"
    searched = stored(blocks.repartition("path", "block").mapInArrow(search, summary), "separators")

    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = searched.select(
        "path",
        "block",
        F.coalesce(F.sum("n_ends").over(before), F.lit(0)).alias("docs_before"),
        F.coalesce(F.max("last_end").over(before), F.lit(-1)).alias("end_before"),
    )
    start = F.coalesce(F.get("ends", F.col("i") - 1), F.col("end_before")) + 1
    return (
        searched.join(carried, ["path", "block"])
        .select("path", "docs_before", "end_before", "ends", F.posexplode("ends").alias("i", "end"))
        .select("path", (F.col("docs_before") + F.col("i")).alias("doc_no"), start.alias("start"), (F.col("end") - start).alias("n_tokens"))
    )
