"""Similarity join of texts on their word n-grams, by a MinHash LSH forest.

Two texts are linked if the Jaccard similarity of their sets of five
consecutive words reaches the threshold. Each distinct text gets a signature
in each of several trees. Texts whose signatures begin alike share a node of
the tree's prefix trie. The prefix is as long as the forest can have it and
still find a pair at the threshold with the target recall.

All texts of a node are compared with each other on their exact n-gram sets,
whatever else the node holds. A large node is dealt into blocks, and each task
compares two of them, so no task grows with the node. A pair that shares
several nodes is compared in the first one. Tasks return groups of texts, not
pairs. The classes are the connected groups of links.

Equal texts are counted once and joined through their hash. A text of fewer
words than an n-gram is one n-gram. NULL texts and texts without words are
linked to nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.llm.files import stored
from crashlake.llm.ragged import gather, offsets_of, pieces
from crashlake.session import ship_library

GRAM_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9995
TREES = 16
DEPTH = 8
#: Texts of a node in one block; a task compares two blocks at most.
BLOCK = 500


def shortest_prefix(similarity: float, recall: float = RECALL, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix at which enough pairs of the given similarity share a node in some tree."""
    enough = [d for d in range(1, depth + 1) if 1 - (1 - similarity**d) ** trees >= recall]
    return max(enough, default=1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def grams(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all n-grams of the texts, the texts' offsets in them, and their numbers of words."""
    split = pc.ascii_split_whitespace(pc.utf8_lower(texts.cast(pa.string()).fill_null("")))
    flat = split.flatten().dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in flat.dictionary.to_pylist()], np.uint64)
    codes = flat.indices.to_numpy()
    real = pc.not_equal(flat.dictionary, "").to_numpy(zero_copy_only=False)[codes] if len(codes) else np.empty(0, bool)
    bounds = split.offsets.to_numpy().astype(np.int64)
    ends = offsets_of(real)[bounds - bounds[0]]
    words = hashes[codes[real]] if len(codes) else hashes
    n_words = np.diff(ends)
    counts = np.where(n_words == 0, 0, np.maximum(1, n_words - size + 1))
    offsets = offsets_of(counts)
    first = np.arange(offsets[-1]) + np.repeat(ends[:-1] - offsets[:-1], counts)
    last = np.repeat(ends[1:], counts)
    found = np.zeros(offsets[-1], np.uint64)
    for k in range(size):
        there = first + k < last
        word = np.where(there, words[np.minimum(first + k, max(len(words) - 1, 0))], np.uint64(0)) if len(words) else found
        found = _mix(found * np.uint64(0x9E3779B97F4A7C15) + word)
    return found, offsets, n_words


def nodes_of(found: np.ndarray, offsets: np.ndarray, prefix: int) -> np.ndarray:
    """Trie nodes of each text with n-grams: a column for each tree."""
    starts = offsets[:-1]
    seeds = np.random.default_rng(7).integers(1, 2**63, (TREES, DEPTH, 2), dtype=np.uint64)
    out = []
    for tree in range(TREES):
        node = np.full(len(starts), tree + 1, np.uint64)
        for depth in range(1, prefix + 1):
            factor, shift = seeds[tree, depth - 1]
            smallest = np.minimum.reduceat((found ^ shift) * (factor | np.uint64(1)) >> np.uint64(16), starts)
            node = _mix(node * np.uint64(0x9E3779B97F4A7C15) + smallest)
        out.append(node)
    return np.column_stack(out).view(np.int64)


def _sign(size: int, prefix: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 4 << 20):
            found, offsets, n_words = grams(batch.column("text"), size)
            some = np.flatnonzero(n_words)
            if not len(some):
                continue
            own = np.append(offsets[some], offsets[-1])
            order = np.arange(len(found)) - np.repeat(own[:-1], np.diff(own))
            place = _mix(found + order.astype(np.uint64))
            sums = [np.add.reduceat(x, own[:-1]).view(np.int64) for x in (place, _mix(place))]
            nodes = nodes_of(found, own, prefix)
            yield pa.record_batch(
                {
                    "id": batch.column("id").take(pa.array(some)),
                    "text_a": sums[0],
                    "text_b": sums[1],
                    "nodes": pa.ListArray.from_arrays(np.arange(len(some) + 1, dtype=np.int32) * nodes.shape[1], nodes.ravel()),
                }
            )

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found, offsets, _ = grams(batch.column("text"), size)
            found = found.view(np.int64)
            rows = [np.unique(found[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            rest = {c: batch.column(c) for c in ("id", "nodes", "places")}
            yield pa.record_batch(rest | {"grams": pa.array(rows, pa.list_(pa.int64()))})

    return run


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each pair of blocks, which follow one another."""
    held, last = [], None
    for batch in batches:
        if not len(batch):
            continue
        cells = np.column_stack([batch.column(c).to_numpy() for c in ("node", "low", "high")])
        cuts = np.flatnonzero((cells[1:] != cells[:-1]).any(axis=1)) + 1
        if held and (cells[0] != last).any():
            yield pa.concat_batches(held)
            held = []
        for start, stop in pairwise([0, *cuts.tolist(), len(batch)]):
            if start:
                yield pa.concat_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
        last = cells[-1]
    if held:
        yield pa.concat_batches(held)


def compare(cell: pa.RecordBatch, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """For each text of two blocks of a node: the smallest id it is connected to, and its number of links."""
    group, n_links = cell.column("id").to_numpy().copy(), np.zeros(len(cell), np.int64)
    nodes = cell.column("nodes").flatten().to_numpy().reshape(len(cell), TREES)
    tree = int(np.argmax(nodes[0] == cell.column("node")[0].as_py()))
    block, one_block = cell.column("block").to_numpy(), cell.column("low")[0] == cell.column("high")[0]
    sizes = pc.list_value_length(cell.column("grams")).to_numpy().astype(np.int64)
    offsets = offsets_of(sizes)
    distinct, codes = np.unique(cell.column("grams").flatten().to_numpy(), return_inverse=True)
    own = np.zeros(len(distinct), np.int32)
    for a in range(len(cell) - 1):
        # Pairs within a block have a task of their own; 0 stands for a node that isn't compared.
        new = ~((nodes[a + 1 :, :tree] == nodes[a, :tree]) & (nodes[a, :tree] != 0)).any(axis=1)
        new &= one_block | (block[a + 1 :] != block[a])
        new &= np.minimum(sizes[a + 1 :], sizes[a]) >= similarity * np.maximum(sizes[a + 1 :], sizes[a]) - 1e-9
        others = a + 1 + np.flatnonzero(new)
        if not len(others):
            continue
        own[codes[offsets[a] : offsets[a + 1]]] = 1
        theirs, starts = gather(codes, offsets, others)
        common = np.add.reduceat(own[theirs], starts[:-1])
        own[codes[offsets[a] : offsets[a + 1]]] = 0
        linked = others[common >= similarity * (sizes[a] + sizes[others] - common) - 1e-9]
        n_links[a] += len(linked)
        n_links[linked] += 1
        joined = np.unique(group[[a, *linked]])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
    return group, n_links


def _compare(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _cells(batches):
            group, n_links = compare(cell, similarity)
            some = pa.array(np.flatnonzero(n_links))
            if len(some):
                yield pa.record_batch({"a": cell.column("id"), "b": pa.array(group), "links": pa.array(n_links)}).take(some)

    return run


def shared_nodes(signed: DataFrame) -> DataFrame:
    """The nodes in which texts are compared: columns ``id``, ``node`` and the node's number of texts ``n``.

    A node is left out if one other node holds all of its texts.
    """
    members = signed.select("id", F.explode("nodes").alias("node"))
    sizes = members.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(members.join(sizes, "node").select("id", "node", "n"), "shared-nodes")
    largest = shared.groupBy("id").agg(F.max(F.struct("n", "node"))["node"].alias("largest"))
    ends = shared.join(largest, "id").groupBy("node").agg(F.min("largest").alias("low"), F.max("largest").alias("high"))
    return shared.join(ends.where("low != high or low = node").select("node"), "node")


def components(links: DataFrame) -> DataFrame:
    """The smallest id connected to each id of the links ``a``, ``b``: columns ``id`` and ``class_id``.

    Links are rehung in turns: first all larger neighbours of an id onto its
    smallest neighbour, then all smaller ones. They end as one star a group.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    state = None
    while True:
        both = ordered.union(ordered.select("b", "a")).toDF("a", "b")
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = stored(large, "links")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        ordered = stored(small.distinct(), "links")
        now = ordered.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return ordered.toDF("id", "class_id")
        state = now


def similar_texts(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: float = SIMILARITY,
    size: int = GRAM_WORDS,
    recall: float = RECALL,
) -> DataFrame:
    """One row for each row of ``docs``: its key, ``class_id`` and ``n_links``.

    ``class_id`` is the smallest key in the class. ``n_links`` counts the
    other rows with the same words and all different texts that are similar
    enough, each once however many copies it has. Keys are distinct integers.
    """
    ship_library(docs.sparkSession)
    prefix = shortest_prefix(similarity, recall)
    rows = docs.select(docs[key].cast("long").alias("id"), docs[text].alias("text"))
    signed = stored(rows.mapInArrow(_sign(size, prefix), "id long, text_a long, text_b long, nodes array<long>"), "signatures")

    # Equal texts stand for each other under their smallest id.
    texts = stored(signed.groupBy("text_a", "text_b").agg(F.min("id").alias("text_id"), F.count("*").alias("copies")), "texts")
    distinct = signed.join(texts.select(F.col("text_id").alias("id")), "id", "left_semi").select("id", "nodes")
    places = shared_nodes(distinct).groupBy("id").agg(F.collect_list(F.struct("node", "n")).alias("places"))
    compared = F.transform("nodes", lambda n: F.when(F.array_contains("places.node", n), n).otherwise(F.lit(0)))
    # Merged at every size: a broadcast of the ids would only do while few texts have partners.
    involved = distinct.join(places, "id").select("id", compared.alias("nodes"), "places").hint("merge")
    place = "array<struct<node: bigint, n: bigint>>"
    sets = rows.join(involved, "id").mapInArrow(_sets(size), f"id long, nodes array<long>, places {place}, grams array<long>")

    # Every text meets each block of its node once.
    blocks = F.ceil(F.col("place.n") / BLOCK)
    dealt = sets.select("id", "nodes", "grams", F.explode("places").alias("place"))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("id"), blocks))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    cells = dealt.select(
        "id", "nodes", "grams", "block", "place.node", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    cells = cells.repartition("node", "low", "high").sortWithinPartitions("node", "low", "high")
    met = stored(cells.mapInArrow(_compare(similarity), "a long, b long, links long"), "links")
    links = met.where("a != b").select("a", "b").distinct()

    classes = components(links).withColumnRenamed("id", "text_id")
    degrees = met.groupBy(F.col("a").alias("text_id")).agg(F.sum("links").alias("links"))
    known = texts.join(classes, "text_id", "left").join(degrees, "text_id", "left")
    found = signed.select("id", "text_a", "text_b").join(known, ["text_a", "text_b"])
    found = found.select(
        "id",
        F.coalesce("class_id", "text_id").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    return rows.select("id").join(found, "id", "left").select(
        F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
