"""Byte-level BPE encoding and decoding with padded numpy matrices.

Texts are cut into pieces by a split pattern, and each distinct piece is
merged once. Pieces of similar length form the rows of one matrix. In every
round each row merges its leftmost pair of lowest rank, found in a hash table
of pairs, and the matrix closes the gap. Rows without a pair left are done.
Texts then pick their pieces' ids, and decoding picks the ids' bytes.

A NULL text counts as an empty one and has no ids. Repeated rows are encoded
alike. A single piece of very many bytes takes too many rounds for a matrix; its
pairs are merged in the same order from a heap.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from crashlake.llm.ragged import chunks, gather, offsets_of, pieces
from crashlake.session import ship_library

#: Regex libraries disagree on which control characters ``\s`` means.
WHITE = r"\p{White_Space}"
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
)
NO_PAIR = np.int64(1) << 40
PAD = -1
#: Cells of one matrix.
MATRIX_CELLS = 1 << 20
#: Bytes of a piece that is merged from a heap.
LONG_PIECE = 2000


class PairTable:
    """Rank of a pair of ids, by open addressing in numpy arrays."""

    def __init__(self, keys: np.ndarray, ranks: np.ndarray):
        self.bits = max(4, int(len(keys) * 4).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NO_PAIR, np.int64)
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] < 0
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.ranks[slots[placed]] = ranks[placed]
            keys, ranks, slots = keys[~placed], ranks[~placed], self._next(slots[~placed])

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & ((1 << self.bits) - 1)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The pairs' ranks; ``NO_PAIR`` where a pair doesn't merge or is padding."""
        keys = np.where((left < 0) | (right < 0), np.int64(-2), left << 20 | right).ravel()
        slots = self._slots(keys)
        found = self.keys[slots]
        ranks = np.where(found == keys, self.ranks[slots], NO_PAIR)
        open_ = np.flatnonzero((found != keys) & (found >= 0) & (keys >= 0))
        slots = slots[open_]
        while len(open_):
            slots = self._next(slots)
            found, wanted = self.keys[slots], keys[open_]
            hit = found == wanted
            ranks[open_[hit]] = self.ranks[slots[hit]]
            go_on = ~hit & (found >= 0)
            open_, slots = open_[go_on], slots[go_on]
        return ranks.reshape(left.shape)


class ByteBpe:
    """Encoder and decoder for one table of byte strings and their ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        tokens = sorted(ranks, key=ranks.get)
        by_id = {ranks[t]: t for t in tokens}
        table = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.token_offsets = offsets_of(np.array([len(t) for t in table]))
        self.token_bytes = np.frombuffer(b"".join(table), np.uint8)
        keys, merged = [], []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    keys.append(left << 20 | right)
                    merged.append(rank)
        self.pairs = PairTable(np.array(keys, np.int64), np.array(merged, np.int64))
        self.pair_lists = keys, merged
        self.split = regex.compile(SPLIT_PATTERN)

    def _merge(self, ids: np.ndarray) -> np.ndarray:
        """Final ids of each row, padded to the width of ``ids``."""
        out = np.full(ids.shape, PAD, np.int64)
        rows = np.arange(len(ids))
        ranks = self.pairs.find(ids[:, :-1], ids[:, 1:])
        while len(rows):
            width = ids.shape[1]
            at = ranks.argmin(axis=1) if width > 1 else np.zeros(len(rows), np.int64)
            low = ranks[np.arange(len(rows)), at] if width > 1 else np.full(len(rows), NO_PAIR)
            live = low < NO_PAIR
            if not live.all():
                out[rows[~live], :width] = ids[~live]
                ids, ranks, rows, at, low = ids[live], ranks[live], rows[live], at[live], low[live]
                if not len(rows):
                    break
            # The merged pair becomes one id, and the rest of the row moves up.
            each = np.arange(len(rows))
            ids[each, at] = low
            keep = np.ones(ids.shape, bool)
            keep[each, at + 1] = False
            ids = ids[keep].reshape(len(rows), width - 1)
            keep = np.ones(ranks.shape, bool)
            keep[each, at] = False
            ranks = ranks[keep].reshape(len(rows), width - 2)
            for side in (at - 1, at):
                there = np.flatnonzero((side >= 0) & (side < width - 2))
                ranks[there, side[there]] = self.pairs.find(ids[there, side[there]], ids[there, side[there] + 1])
        return out

    @cached_property
    def pair_ranks(self) -> dict[int, int]:
        return dict(zip(*self.pair_lists, strict=True))

    def _merge_long(self, ids: list[int]) -> list[int]:
        """Final ids of one long piece. A heap finds each next pair, so the time stays in proportion to the length."""
        ranks, n = self.pair_ranks, len(ids)
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        heap = [(rank, i) for i in range(n - 1) if (rank := ranks.get(ids[i] << 20 | ids[i + 1])) is not None]
        heapify(heap)
        while heap:
            rank, i = heappop(heap)
            j = after[i]
            # An entry is out of date if either id of its pair has been merged since.
            if ids[i] < 0 or j >= n or ranks.get(ids[i] << 20 | ids[j]) != rank:
                continue
            ids[i], ids[j], after[i] = rank, PAD, after[j]
            if after[j] < n:
                before[after[j]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < n and (new := ranks.get(ids[left] << 20 | ids[after[left]])) is not None:
                    heappush(heap, (new, left))
        return [x for x in ids if x >= 0]

    def encode_pieces(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every piece one after another, and their offsets."""
        known = np.array([self.ranks.get(p, PAD) for p in found], np.int64)
        sizes = np.array([len(p) for p in found], np.int64)
        starts = offsets_of(sizes)
        raw = self.byte_ids[np.frombuffer(b"".join(found), np.uint8)]
        counts = np.where(known >= 0, 1, 0)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        for piece in np.flatnonzero((known < 0) & (sizes > LONG_PIECE)):
            merged = np.array(self._merge_long(raw[starts[piece] : starts[piece + 1]].tolist()), np.int64)
            counts[piece] = len(merged)
            done.append((np.array([piece]), merged))
        todo = np.flatnonzero((known < 0) & (sizes <= LONG_PIECE))
        todo = todo[np.argsort(sizes[todo], kind="stable")]
        while len(todo):
            # Sorted by length, so a bucket ends where padding or its size would grow too large.
            width = max(8, int(sizes[todo[0]] * 5 // 4))
            take = int(np.searchsorted(sizes[todo], width, side="right"))
            take = max(1, min(take, MATRIX_CELLS // width))
            rows, todo = todo[:take], todo[take:]
            width = int(sizes[rows[-1]])
            column = np.arange(width)
            inside = column < sizes[rows][:, None]
            matrix = np.where(inside, raw[np.minimum(starts[rows][:, None] + column, len(raw) - 1)], PAD)
            merged = self._merge(matrix)
            counts[rows] = (merged >= 0).sum(axis=1)
            done.append((rows, merged[merged >= 0]))
        offsets = offsets_of(counts)
        ids = np.empty(offsets[-1], np.uint32)
        direct = np.flatnonzero(known >= 0)
        ids[offsets[direct]] = known[direct]
        for rows, values in done:
            own = offsets_of(counts[rows])
            ids[np.arange(own[-1]) + np.repeat(offsets[rows] - own[:-1], counts[rows])] = values
        return ids, offsets

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every text one after another as unsigned 32-bit integers, and their offsets."""
        parts, codes, offsets = chunks(texts.cast(pa.string()).fill_null(""))
        numbers: dict[str, int] = {}
        of_part, counts = [], []
        for part in parts:
            cut = self.split.findall(part)
            counts.append(len(cut))
            of_part.extend(numbers.setdefault(p, len(numbers)) for p in cut)
        ids, id_offsets = self.encode_pieces([p.encode() for p in numbers])
        picks = np.array(of_part, np.int64)
        ids, piece_ends = gather(ids, id_offsets, picks)
        part_offsets = piece_ends[offsets_of(np.array(counts, np.int64))]
        ids, ends = gather(ids, part_offsets, codes)
        return ids, ends[offsets]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of every row of ids one after another, and their offsets."""
        raw, ends = gather(self.token_bytes, self.token_offsets, ids.astype(np.int64))
        return raw, ends[offsets]


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks from the lines of a rank file: a byte string in base64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=2)
def coder(content: bytes) -> ByteBpe:
    """One encoder for each rank file and worker process."""
    return ByteBpe(parse_ranks(content))


def encode_and_decode(docs: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row: its key, number of ids, ids, and the bytes that the ids decode to.

    ``ids`` holds little-endian unsigned 32-bit integers. ``ranks_file`` is a
    local path that is read once where the job starts, and sent to the tasks.
    """
    spark = docs.sparkSession
    ship_library(spark)
    with open(ranks_file, "rb") as f:
        sent = spark.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = coder(sent.value)
        for batch in pieces(batches, "text"):
            ids, offsets = bpe.encode(batch.column("text"))
            raw, ends = bpe.decode(ids, offsets)
            id_bytes, raw_bytes = ids.astype("<u4").tobytes(), raw.tobytes()
            yield pa.record_batch(
                {
                    "key": batch.column("key"),
                    "n_tokens": np.diff(offsets),
                    "ids": [id_bytes[4 * a : 4 * b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)],
                    "decoded": [raw_bytes[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)],
                }
            )

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    coded = rows.mapInArrow(run, f"key {kind}, n_tokens long, ids binary, decoded binary")
    return coded.withColumnRenamed("key", key)
