"""Drop lines that many documents share, keeping each in one of them.

Lines are compared by key: without white space at both ends, and with A-Z in
lower case. A long enough key that enough documents hold stays only in the
document with the largest id.

Keys are counted by hash, with partial sums before the shuffle. The hashes of
keys in two or more documents are cut into shards of bounded size, and each
shard becomes a minimal perfect hash over arrays of fingerprints, counts and
keeping documents. Documents then send their lines' hashes, not the lines, to
these arrays. A shard that holds very common lines is copied to as many tasks
as its number of lines asks for, so no task gets them all.

A NULL text counts as an empty one, which is one empty line. Rows with equal
ids count as documents of their own, and if they hold the largest id, each
keeps the line.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.llm.files import stored
from crashlake.llm.perfect_hash import PerfectHash, build
from crashlake.llm.text_columns import WHITE_CHARS, ascii_lower
from crashlake.session import ship_library

MIN_CHARS = 40
MIN_DOCS = 5
#: Keys of one shard: its arrays take about 30 MB.
SHARD_KEYS = 1 << 20


def line_key(line: Column) -> Column:
    return ascii_lower(F.btrim(line, F.lit(WHITE_CHARS)))


def _slot(key: Column) -> Column:
    return F.xxhash64(key)


def _long_slot(line: Column, min_chars: int) -> Column:
    """The hash of a line's key, or NULL if the key is too short to be shared."""
    return F.when((F.length(line) >= min_chars) & (F.length(line_key(line)) >= min_chars), _slot(line_key(line)))


def _fingerprint(key: Column) -> Column:
    """A second hash, independent of the first: a line is known by both."""
    return F.xxhash64(F.lit("fingerprint"), key)


def _among(ordered: Column, value: Column) -> Column:
    """Whether a sorted array without NULL holds the value, by binary search.

    Steps of falling powers of two lead to the last element that isn't larger.
    """
    steps = F.transform(F.sequence(F.floor(F.log2(F.size(ordered))), F.lit(0), F.lit(-1)), lambda k: F.pow(F.lit(2), k).cast("int"))
    at = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(ordered, at + step) <= value, at + step).otherwise(at))
    return F.get(ordered, at) == value


def _halves(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """The two hashes of each row side by side."""
    return np.column_stack([rows.column(n).to_numpy() for n in ("slot", "fingerprint")]).view(np.uint64)


def _index_shard(table: pa.Table) -> pa.Table:
    """One row with the arrays of a shard."""
    keys = _halves(table)
    levels = build(keys)
    order = np.argsort(PerfectHash(levels, len(keys)).number(keys))
    arrays = [table[name].to_numpy()[order] for name in ("fingerprint", "docs", "keeper")]
    content = pickle.dumps((levels, *arrays), protocol=5)
    return pa.table({"shard": table["shard"][:1], "arrays": pa.array([content], pa.binary())})


def _probe(min_docs: int):
    """Arrow task: arrays of a shard arrive before the lines that ask for them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None
        for batch in batches:
            heads = np.flatnonzero(pc.is_valid(batch.column("arrays")).to_numpy(zero_copy_only=False))
            for start, stop in zip([0, *heads], [*heads, batch.num_rows], strict=True):
                part = batch.slice(start, stop - start)
                if part.num_rows and (content := part.column("arrays")[0].as_py()) is not None:
                    levels, *arrays = pickle.loads(content)
                    known = PerfectHash(levels, len(arrays[0])), *arrays
                    part = part.slice(1)
                if known is None or not part.num_rows:
                    continue
                numbers, fingerprints, docs, keepers = known
                slots, marks, ids = (part.column(n).to_numpy() for n in ("slot", "fingerprint", "id"))
                at = numbers.number(_halves(part))
                drop = (at >= 0) & (fingerprints[at] == marks) & (docs[at] >= min_docs) & (keepers[at] != ids)
                yield pa.record_batch({"id": ids[drop], "slot": slots[drop]})

    return run


def drop_shared_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS
) -> DataFrame:
    """Every row of ``docs`` with ``text`` less the shared lines, and ``n_lines`` and ``n_dropped``.

    The two counts replace columns of those names. ``key`` must be an integer
    and not NULL.
    """
    spark = docs.sparkSession
    ship_library(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    long_keys = F.filter(
        F.transform(F.split(F.coalesce(docs[text], F.lit("")), "\n"), line_key), lambda k: F.length(k) >= min_chars
    )
    found = docs.select(docs[key].cast("long").alias("id"), F.explode(F.array_distinct(long_keys)).alias("k"))
    hashed = found.select("id", _slot(F.col("k")).alias("slot"), _fingerprint(F.col("k")).alias("fingerprint"))
    lines = stored(hashed, "line-hashes")
    counted = lines.groupBy("slot", "fingerprint").agg(F.count("*").alias("docs"), F.max("id").alias("keeper"))
    counts = stored(counted.where("docs > 1"), "line-counts")
    total, n_keys = lines.count(), counts.count()

    n_shards = max(tasks, -(-n_keys // SHARD_KEYS))
    shard = F.pmod("slot", F.lit(n_shards)).alias("shard")
    index = counts.select("*", shard).groupBy("shard").applyInArrow(_index_shard, "shard long, arrays binary")
    # One row for each shard: how many tasks share its lines, and the first of them.
    share = max(1, -(-total // n_shards))
    sizes = lines.select(shard).groupBy("shard").agg(F.ceil(F.count("*") / share).alias("copies"))

    copies = index.join(F.broadcast(sizes), "shard").select(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("copy"), "arrays"
    )
    asks = lines.select("*", shard).join(F.broadcast(sizes), "shard")
    asks = asks.select("shard", F.pmod(F.xxhash64("id"), "copies").alias("copy"), "id", "slot", "fingerprint")
    met = (
        copies.unionByName(asks, allowMissingColumns=True)
        .repartition(2 * n_shards, "shard", "copy")
        .sortWithinPartitions("shard", "copy", F.col("arrays").isNull())
    )
    dropped = (
        met.select("arrays", "id", "slot", "fingerprint")
        .mapInArrow(_probe(min_docs), "id long, slot long")
        .groupBy("id")
        .agg(F.sort_array(F.collect_set("slot")).alias("_dropped"))
    )

    split = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
    # Each line's hash is worked out once, before the search that reads it many times.
    hashed_lines = F.transform(split, lambda line: F.struct(line.alias("line"), _long_slot(line, min_chars).alias("slot")))
    stays = F.filter(hashed_lines, lambda x: x["slot"].isNull() | ~_among(F.col("_dropped"), x["slot"]))["line"]
    joined = docs.join(dropped.withColumnRenamed("id", "_id"), F.col(key).cast("long") == F.col("_id"), "left")
    return (
        joined.withColumn("_kept", F.when(F.col("_dropped").isNull(), split).otherwise(stays))
        .withColumn("n_lines", F.size(split).cast("long"))
        .withColumn("n_dropped", F.col("n_lines") - F.size("_kept"))
        .withColumn(text, F.array_join("_kept", "\n"))
        .drop("_id", "_dropped", "_kept")
    )
