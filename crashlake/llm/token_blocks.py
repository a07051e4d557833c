"""Token-id files in patched frame-of-reference blocks.

A file holds the ids of its documents one after another, in ascending key
order, cut into blocks of ``BLOCK`` ids. A block stores its smallest id once
and packs the differences at the width that most of them fit into. The few
larger ones leave their high bits in an exception list. The block index at
the end of the file gives each block's start, so any block can be read alone.
The document index gives each document's key and number of ids.

Layout, little-endian: blocks, block index, document index, and a tail of
their counts.
"""

from __future__ import annotations

import os
import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlake.llm.files import locate, stored, whole_file
from crashlake.llm.ragged import chunks, gather, offsets_of, pieces
from crashlake.session import fresh_path, ship_library

BLOCK = 1024
#: Share of a block's ids that its width must hold; the rest are exceptions.
FITTING_PERCENT = 95
BLOCK_INDEX = np.dtype([("start", "<u8"), ("n", "<u4"), ("low", "<u4"), ("width", "u1"), ("patches", "<u2")])
DOC_INDEX = np.dtype([("key", "<i8"), ("n", "<i8")])
TAIL = struct.Struct("<8sQQ")
MAGIC = b"PFORIDS1"
#: Blocks decoded at once.
READ_BLOCKS = 512
#: Text bytes encoded at once.
PIECE = 6 << 20
#: Parts given to the tokenizer at once, parts remembered by a worker, and characters of the longest of them.
ENCODED_AT_ONCE = 10_000
REMEMBERED = 1_500_000
LONGEST_REMEMBERED = 60
#: Marks that a tokenizer never joins to the word before them.
MARKS = ".,;:!?"


def pack(ids: np.ndarray, start: int = 0) -> tuple[bytes, np.ndarray]:
    """Blocks of the ids, and their index with starts counted from ``start``."""
    n_blocks = -(-len(ids) // BLOCK)
    index = np.zeros(n_blocks, BLOCK_INDEX)
    index["n"] = np.minimum(BLOCK, len(ids) - BLOCK * np.arange(n_blocks))
    # The last block is filled up with its own last id.
    rows = np.concatenate([ids, np.repeat(ids[-1:], n_blocks * BLOCK - len(ids))]).reshape(n_blocks, BLOCK)
    index["low"] = rows.min(axis=1, initial=np.iinfo(np.uint32).max)
    rest = rows - index["low"][:, None].astype(np.uint32)
    typical = np.sort(rest, axis=1)[:, BLOCK * FITTING_PERCENT // 100] if n_blocks else rest[:, :0].sum(axis=1)
    index["width"] = np.ceil(np.log2(typical.astype(np.float64) + 1))
    parts: list[bytes] = [b""] * n_blocks
    for width in np.unique(index["width"]):
        own = np.flatnonzero(index["width"] == width)
        bits = np.unpackbits(rest[own].astype("<u4").view(np.uint8).reshape(len(own), BLOCK, 4), axis=2, count=width, bitorder="little")
        packed = np.packbits(bits.reshape(len(own), -1), axis=1, bitorder="little")
        high = (rest[own].astype(np.uint64) >> np.uint64(width)).astype("<u4")
        for k, block in enumerate(own):
            at = np.flatnonzero(high[k])
            index["patches"][block] = len(at)
            parts[block] = packed[k].tobytes() + at.astype("<u2").tobytes() + high[k][at].tobytes()
    index["start"] = start + offsets_of(np.array([len(p) for p in parts], np.int64))[:-1]
    return b"".join(parts), index


def unpack(blocks: bytes, index: np.ndarray) -> np.ndarray:
    """Ids of consecutive blocks."""
    raw = np.frombuffer(blocks, np.uint8)
    starts = (index["start"] - index["start"][:1]).astype(np.int64)
    rows = np.zeros((len(index), BLOCK), np.uint32)
    for width in np.unique(index["width"]):
        own = np.flatnonzero(index["width"] == width)
        size = int(width) * BLOCK // 8
        packed = raw[starts[own][:, None] + np.arange(size)]
        bits = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(own), BLOCK, int(width))
        whole = np.zeros((len(own), BLOCK, 32), np.uint8)
        whole[:, :, :width] = bits
        values = np.packbits(whole, axis=2, bitorder="little").view("<u4")[:, :, 0]
        for k, block in enumerate(own):
            if n := int(index["patches"][block]):
                at = starts[block] + size
                places = raw[at : at + 2 * n].view("<u2")
                values[k, places] |= raw[at + 2 * n : at + 6 * n].copy().view("<u4") << np.uint32(width)
        rows[own] = values
    rows += index["low"][:, None]
    return rows[np.arange(BLOCK) < index["n"][:, None]]


def write_file(path: str, attempt: int, batches: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[int, int]:
    """One file from batches of (keys, ids per document, ids); its numbers of documents and ids."""
    indexes, docs, start, waiting = [], [], 0, np.empty(0, np.uint32)
    with whole_file(path, attempt) as out:

        def put(ids: np.ndarray) -> None:
            nonlocal start
            if len(ids):
                blocks, index = pack(ids, start)
                out.write(blocks)
                indexes.append(index)
                start += len(blocks)

        for keys, counts, ids in batches:
            own = np.zeros(len(keys), DOC_INDEX)
            own["key"], own["n"] = keys, counts
            docs.append(own)
            waiting = np.concatenate([waiting, ids])
            full = len(waiting) // BLOCK * BLOCK
            put(waiting[:full])
            waiting = waiting[full:]
        put(waiting)
        index = np.concatenate([np.zeros(0, BLOCK_INDEX), *indexes])
        doc_index = np.concatenate([np.zeros(0, DOC_INDEX), *docs])
        out.write(index.tobytes() + doc_index.tobytes() + TAIL.pack(MAGIC, len(index), len(doc_index)))
    return len(doc_index), int(doc_index["n"].sum())


def read_file(path: str) -> Iterator[tuple[int, int, np.ndarray, bool]]:
    """Every document of a file in order: key, number of ids, ids, and whether more of its ids follow."""
    fs, inner = locate(path)
    with fs.open_input_file(inner) as f:
        size = f.size()
        magic, n_blocks, n_docs = TAIL.unpack(f.read_at(TAIL.size, size - TAIL.size))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token-id file")
        docs_at = size - TAIL.size - n_docs * DOC_INDEX.itemsize
        index_at = docs_at - n_blocks * BLOCK_INDEX.itemsize
        docs = np.frombuffer(f.read_at(size - TAIL.size - docs_at, docs_at), DOC_INDEX)
        index = np.frombuffer(f.read_at(docs_at - index_at, index_at), BLOCK_INDEX)
        doc, left = 0, int(docs["n"][0]) if n_docs else 0
        for first in range(0, n_blocks, READ_BLOCKS):
            group = index[first : first + READ_BLOCKS]
            stop = int(index["start"][first + READ_BLOCKS]) if first + READ_BLOCKS < n_blocks else index_at
            ids = unpack(f.read_at(stop - int(group["start"][0]), int(group["start"][0])), group)
            at = 0
            while doc < n_docs and (left == 0 or at < len(ids)):
                got = ids[at : at + left]
                at, left = at + len(got), left - len(got)
                yield int(docs["key"][doc]), int(docs["n"][doc]), got, left > 0
                if left == 0:
                    doc += 1
                    left = int(docs["n"][doc]) if doc < n_docs else 0


class WordIds:
    """Ids of the parts that texts are cut into; those met before are remembered."""

    def __init__(self, content: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(content)
        self.known: dict[str, bytes] = {}

    def _encode(self, new: list[str]) -> None:
        # What the library returns for a part takes far more memory than its ids.
        for start in range(0, len(new), ENCODED_AT_ONCE):
            group = new[start : start + ENCODED_AT_ONCE]
            for part, found in zip(group, self.tokenizer.encode_batch_fast(group, add_special_tokens=False), strict=True):
                self.known[part] = array("I", found.ids).tobytes()

    def __call__(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts one after another, and the parts' offsets in them."""
        known = self.known
        new = [part for part in parts if part not in known]
        if new:
            # A word is encoded once, whatever marks follow it.
            words = [part.rstrip(MARKS) for part in new]
            words = [word if word and word[-1].isalnum() else part for word, part in zip(words, new, strict=True)]
            marks = [part[len(word) :] for word, part in zip(words, new, strict=True)]
            self._encode([part for part in {*words, *marks} if part not in known])
            for part, word, mark in zip(new, words, marks, strict=True):
                if mark:
                    known[part] = known[word] + known[mark]
        ids = [known[part] for part in parts]
        if len(known) > REMEMBERED:
            known.clear()
        for part in new:
            if len(part) > LONGEST_REMEMBERED:
                known.pop(part, None)
                known.pop(part.rstrip(MARKS), None)
        offsets = offsets_of(np.fromiter(map(len, ids), np.int64, len(ids)) // 4)
        return np.frombuffer(b"".join(ids), np.uint32), offsets


@lru_cache(maxsize=1)
def word_ids(content: bytes) -> WordIds:
    """The worker's own memory of ids, which it keeps from task to task."""
    return WordIds(content)


def write_ids(docs: DataFrame, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write all documents' ids in ascending key order; one row for each file.

    Returns ``path``, ``part``, ``n_docs``, ``n_ids`` and ``first_id``, the
    ids in all files before it. A NULL text counts as an empty one and has
    only its end id. Rows with equal keys stand next to each other. Keys are
    integers. ``tokenizer_file`` must treat texts between spaces
    independently, and ``MARKS`` after a word apart from it, as tokenizers of
    words do.
    """
    spark = docs.sparkSession
    ship_library(spark)
    folder = fresh_path(spark, "token-ids")
    with open(tokenizer_file, "rb") as f:
        sent = spark.sparkContext.broadcast(f.read())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        known = word_ids(sent.value)
        for batch in pieces(batches, "text", PIECE):
            parts, codes, offsets = chunks(batch.column("text").cast(pa.string()).fill_null(""))
            found, part_offsets = known(parts)
            found, part_offsets = np.append(found, np.uint32(end_id)), np.append(part_offsets, part_offsets[-1] + 1)
            # Every document picks the end id last.
            codes = np.insert(codes, offsets[1:], len(parts))
            ids, ends = gather(found, part_offsets, codes)
            yield batch.column("key").to_numpy(), np.diff(ends[offsets + np.arange(len(offsets))]), ids

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        path = f"{folder}/part-{task.partitionId():06d}.ids"
        n_docs, n_ids = write_file(path, task.taskAttemptId(), encoded(batches))
        yield pa.record_batch({"path": [path], "part": [task.partitionId()], "n_docs": [n_docs], "n_ids": [n_ids]})

    rows = docs.select(docs[key].cast("long").alias("key"), docs[text].alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")
    # Written once; a second evaluation of the plan would write the files again.
    files = stored(ordered.mapInArrow(write, "path string, part long, n_docs long, n_ids long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return files.withColumn("first_id", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_ids(files: DataFrame) -> DataFrame:
    """One row for each document in the files: ``key``, ``start``, ``n_tokens`` and ``ids_crc32``."""
    ship_library(files.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start, crc, out = row["first_id"], 0, []
                for key, n, ids, more in read_file(row["path"]):
                    crc = zlib.crc32(ids.astype("<u4").tobytes(), crc)
                    if more:
                        continue
                    out.append((key, start, n, crc))
                    start, crc = start + n, 0
                    if len(out) == 10_000:
                        yield _rows(out)
                        out = []
                yield _rows(out)

    spread = files.select("path", "first_id", "part").repartition("part")
    return spread.mapInArrow(run, "key long, start long, n_tokens long, ids_crc32 long")


def _rows(found: list[tuple[int, int, int, int]]) -> pa.RecordBatch:
    columns = np.array(found, np.int64).reshape(-1, 4).T
    return pa.record_batch(dict(zip(("key", "start", "n_tokens", "ids_crc32"), columns, strict=True)))
