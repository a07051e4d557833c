"""Near-duplicate texts by a MinHash LSH forest of sorted signatures.

A text is the set of its word shingles. Each of several orders sorts all texts
by a MinHash signature of its own, so that similar texts are likely to stand
next to each other with a long common prefix. Neighbours that share a prefix
form a region. A region of few texts may share a short prefix. Where many
texts share it, the region is divided by the next places of the signature, up
to a depth at which a pair at the threshold still meets in some order with the
stated recall. So the depth follows how crowded each region is.

Texts of a region are compared on their full shingle sets. Only groups are
wanted, so texts that are connected already are not compared again: a crowd of
near copies takes one comparison each. A region that stays large at full depth
is first compared in chunks. Then the texts outside its largest group visit
all chunks, so that no link between two groups is lost.

Equal sets stand for each other. A text of fewer words than a shingle is one
shingle. NULL texts and texts without words are linked to nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.llm.files import stored
from crashlake.llm.ngram_join import components
from crashlake.llm.ragged import gather, offsets_of, pieces, runs
from crashlake.session import ship_library

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 85
ORDERS = 16
#: Places of a signature that the texts of a region share, at least and at most.
#: At 85 % similarity, a pair misses all 16 orders at depth 6 once in 2,000 times, at depth 4 once in 100,000.
DEPTHS = (4, 5, 6)
#: Texts of a region, or of a chunk of a large one.
REGION = 400
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles in ascending order, and the texts' offsets in them."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string()).fill_null("")))
    words = split.flatten().dictionary_encode()
    numbers = np.array([xxhash.xxh64_intdigest(w) if w else 0 for w in words.dictionary.to_pylist()], np.uint64)
    codes = numbers[words.indices.to_numpy()] if len(words) else np.empty(0, np.uint64)
    # White space at either end of a text leaves an empty word.
    bounds = offsets_of(codes != 0)[offsets_of(pc.list_value_length(split).to_numpy())]
    codes = codes[codes != 0]
    whole = np.zeros(len(codes), np.uint64)
    for k in range(size):
        # Words past the end of the batch count as none; such shingles are left out below.
        whole = mixed(whole * GOLDEN + np.append(codes[k:], np.zeros(min(k, len(codes)), np.uint64)))
    sets = []
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if stop - start >= size:
            sets.append(np.unique(whole[start : stop - size + 1]))
        elif stop > start:
            sets.append(np.array([xxhash.xxh64_intdigest(codes[start:stop].tobytes())], np.uint64))
        else:
            sets.append(codes[:0])
    return np.concatenate([codes[:0], *sets]), offsets_of(np.array([len(s) for s in sets], np.int64))


def signatures(found: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each set and order, the places of its signature, each as a 16-bit number."""
    seeds = np.random.default_rng(12).integers(1, 1 << 32, (ORDERS, DEPTHS[-1], 2), dtype=np.uint64).astype(np.uint32)
    short = (found >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), ORDERS, DEPTHS[-1]), np.uint16)
    for order in range(ORDERS):
        for place, (flip, factor) in enumerate(seeds[order]):
            lowest = np.minimum.reduceat((short ^ flip) * (factor | np.uint32(1)), starts)
            out[:, order, place] = lowest * np.uint32(0x9E3779B1) >> np.uint32(16)
    return out


def _sign(size: int):
    width = 2 * DEPTHS[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 4 << 20):
            found, offsets = shingles(batch.column("text"), size)
            some = np.flatnonzero(np.diff(offsets))
            if not len(some):
                continue
            starts = offsets[some]
            places = signatures(found, starts)
            cuts = np.arange(len(some) * ORDERS + 1, dtype=np.int32) * width
            flat = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(places.tobytes())])
            yield pa.record_batch(
                {
                    "id": batch.column("id").take(pa.array(some)),
                    "n": np.diff(offsets)[some],
                    "set_a": np.add.reduceat(mixed(found), starts).view(np.int64),
                    "set_b": np.add.reduceat(mixed(found * GOLDEN), starts).view(np.int64),
                    "orders": pa.ListArray.from_arrays(np.arange(len(some) + 1, dtype=np.int32) * ORDERS, flat),
                }
            )

    return run


def with_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted signatures, those that share the least depth with the one before or after them.

    The first and last row of a batch stay, as their neighbours aren't known here.
    """
    for batch in batches:
        if len(batch):
            joined = b"".join(batch.column("signature").to_pylist())
            places = np.frombuffer(joined, np.uint16).reshape(len(batch), -1)[:, : DEPTHS[0]]
            order = batch.column("order").to_numpy()
            shared = (places[1:] == places[:-1]).all(axis=1) & (order[1:] == order[:-1])
            yield batch.filter(pa.array(np.append(True, shared) | np.append(shared, True)))


def regions(texts: DataFrame) -> DataFrame:
    """Groups of neighbours in the sorted orders: columns ``id``, ``region`` and its number of texts ``n``.

    A region is left out if another one holds all of its texts.
    """
    rows = texts.select("id", F.posexplode("orders").alias("order", "signature"))
    # The id splits a run of equal signatures over several tasks.
    ordered = rows.repartitionByRange("order", "signature", "id").sortWithinPartitions("order", "signature")
    crowded = stored(ordered.mapInArrow(with_neighbours, ordered.schema), "neighbours")
    found = None
    for depth in DEPTHS:
        keyed = crowded.withColumn("region", F.xxhash64("order", F.expr(f"substring(signature, 1, {2 * depth})")))
        sizes = keyed.groupBy("region").agg(F.count("*").alias("n")).where("n > 1")
        sized = stored(keyed.join(sizes, "region"), "regions")
        fit = F.lit(True) if depth == DEPTHS[-1] else F.col("n") <= REGION
        own = sized.where(fit).select("id", "region", "n")
        found = own if found is None else found.union(own)
        crowded = sized.where(~fit).drop("region", "n")
    largest = found.groupBy("id").agg(F.max(F.struct("n", "region"))["region"].alias("largest"))
    ends = found.join(largest, "id").groupBy("region").agg(F.min("largest").alias("low"), F.max("largest").alias("high"))
    return found.join(ends.where("low != high or low = region").select("region"), "region")


def connect(cell: pa.RecordBatch, percent: int) -> np.ndarray:
    """The smallest id that each text of a cell is connected to by similar pairs.

    Texts of one ``group`` count as connected. With visitors in the cell, only
    they are compared with the others.
    """
    group = cell.column("group").to_numpy().copy()
    visits = cell.column("visits").to_numpy(zero_copy_only=False)
    sizes = pc.list_value_length(cell.column("shingles")).to_numpy().astype(np.int64)
    offsets = offsets_of(sizes)
    distinct, codes = np.unique(cell.column("shingles").flatten().to_numpy(), return_inverse=True)
    own = np.zeros(len(distinct), np.int32)
    for a in np.flatnonzero(visits) if visits.any() else range(len(cell) - 1):
        new = group != group[a]
        new &= ~visits if visits.any() else np.arange(len(cell)) > a
        new &= 100 * np.minimum(sizes, sizes[a]) >= percent * np.maximum(sizes, sizes[a])
        others = np.flatnonzero(new)
        if not len(others):
            continue
        own[codes[offsets[a] : offsets[a + 1]]] = 1
        theirs, starts = gather(codes, offsets, others)
        common = np.add.reduceat(own[theirs], starts[:-1])
        own[codes[offsets[a] : offsets[a + 1]]] = 0
        linked = others[100 * common >= percent * (sizes[a] + sizes[others] - common)]
        joined = np.unique(group[[a, *linked]])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
    return group


def with_sets(rows: DataFrame, cells: DataFrame, size: int) -> DataFrame:
    """The texts that meet others: ``id``, ``cells`` and ``shingles``, the text's full set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found, offsets = shingles(batch.column("text"), size)
            lists = pa.ListArray.from_arrays(offsets.astype(np.int32), found.view(np.int64))
            yield pa.record_batch({"id": batch.column("id"), "cells": batch.column("cells"), "shingles": lists})

    # Merged at every size: a broadcast of the ids would only do while few texts have partners.
    met = rows.join(gathered(cells).hint("merge"), "id").select("id", "text", "cells")
    return met.mapInArrow(run, f"id long, cells {met.schema['cells'].dataType.simpleString()}, shingles array<long>")


def gathered(cells: DataFrame) -> DataFrame:
    """Each text's cells in one row."""
    return cells.groupBy("id").agg(F.collect_list(F.struct("region", "chunk", "guests", "group", "visits")).alias("cells"))


def links(placed: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between similar texts that meet in a cell.

    ``placed`` holds each text's ``id``, ``shingles`` and ``cells``: each
    cell's numbers, and the text's group and whether it visits there.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in runs(batches, ["region", "chunk", "guests"]):
            before, after = cell.column("group").to_numpy(), connect(cell, percent)
            some = np.flatnonzero(before != after)
            yield pa.record_batch({"a": before[some], "b": after[some]})

    dealt = placed.select("id", "shingles", F.inline("cells")).repartition("region", "chunk", "guests")
    return dealt.sortWithinPartitions("region", "chunk", "guests", "id").mapInArrow(compare, "a long, b long").distinct()


def visits(chunked: DataFrame, classes: DataFrame) -> DataFrame:
    """Cells in which the groups of a large region meet: all texts outside its largest group, and every other text."""
    members = chunked.join(classes, "id", "left").select("id", "region", F.coalesce("class_id", "id").alias("group"))
    groups = members.groupBy("region", "group").agg(F.count("*").alias("n"))
    most = groups.groupBy("region").agg(F.sum("n").alias("n"), F.max(F.struct("n", "group")).alias("main"))
    # Regions of a single group are done.
    open_ = most.where("n > main.n").select("region", F.col("main.group").alias("main"), "n", (F.col("n") - F.col("main.n")).alias("others"))
    members = members.join(open_, "region")

    def share(n: str):
        return F.ceil(F.col(n) / REGION)

    stays = members.select(
        "id", "region", F.pmod(F.xxhash64("id"), share("n")).alias("chunk"),
        F.explode(F.sequence(F.lit(0).cast("long"), share("others") - 1)).alias("guests"), "group", F.lit(False).alias("visits"),
    )
    comes = members.where("group != main").select(
        "id", "region", F.explode(F.sequence(F.lit(0).cast("long"), share("n") - 1)).alias("chunk"),
        F.pmod(F.xxhash64("id"), share("others")).alias("guests"), "group", F.lit(True).alias("visits"),
    )
    return stays.union(comes)


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = SIMILAR_PERCENT, size: int = SHINGLE_WORDS
) -> DataFrame:
    """One row for each row of ``docs``: its key, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest key among the texts that the row's text is
    connected to by pairs whose shingle sets overlap by ``percent`` of their
    union. Keys are distinct integers.
    """
    ship_library(docs.sparkSession)
    rows = docs.select(docs[key].cast("long").alias("id"), docs[text].alias("text"))
    signed = stored(rows.mapInArrow(_sign(size), "id long, n long, set_a long, set_b long, orders array<binary>"), "signatures")
    # Equal sets have equal signatures, so any will do.
    texts = stored(signed.groupBy("set_a", "set_b").agg(F.min("id").alias("id"), F.first("orders").alias("orders")), "texts")

    met = stored(regions(texts), "regions")
    chunk = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / REGION))
    cells = met.select("id", "region", chunk.alias("chunk"), F.lit(0).cast("long").alias("guests"), F.col("id").alias("group"), F.lit(False).alias("visits"))
    sets = stored(with_sets(rows, cells, size), "shingle-sets")
    near = stored(links(sets, percent), "links")
    classes = components(near)
    across = stored(visits(met.where(F.col("n") > REGION), classes), "visits")
    if not across.isEmpty():
        classes = components(near.union(links(sets.drop("cells").join(gathered(across), "id"), percent)))

    known = texts.select("set_a", "set_b", F.col("id").alias("text_id")).join(classes.withColumnRenamed("id", "text_id"), "text_id", "left")
    found = signed.select("id", "n", "set_a", "set_b").join(known, ["set_a", "set_b"])
    found = found.select("id", "n", F.coalesce("class_id", "text_id").alias("class_id"))
    return rows.select("id").join(found, "id", "left").select(
        F.col("id").alias(key), F.coalesce("n", F.lit(0)).alias("n_shingles"), F.coalesce("class_id", "id").alias("component_id")
    )
