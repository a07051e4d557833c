"""Draw documents that resemble a target set, by importance resampling on hashed n-grams.

Every text becomes a bag of n-grams, each hashed into one of a fixed number of
buckets by its CRC-32. A bucket's gain is the logarithm of how much more often
the target set uses it than the documents do. A document's weight is the sum
of its gains. Gumbel noise from a hash of the key turns the highest weights
into a random draw without replacement, which any later run repeats.

A text is scanned once. Its words, joined by single spaces, give running CRCs,
and any n-gram's CRC follows from those at its start and end, so longer
n-grams cost no further reading. Bucket numbers are stored, and counts and
weights come from them.

NULL texts and texts without words have no n-grams and weight 0. Equal texts
count each time. Ties in the draw go to the smaller key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from crashlake.llm.files import stored
from crashlake.llm.prefix_crc import RunningSums
from crashlake.llm.ragged import offsets_of, pieces
from crashlake.session import ship_library

LONGEST = 1
BUCKETS = 10_000
MIN_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024
SPACE = 32
#: Text bytes scanned at once.
PIECE = 4 << 20


def word_bytes() -> np.ndarray:
    """Each byte as it stands in a word, A-Z in lower case; a space for those between words."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += SPACE
    between = np.ones(128, bool)
    between[[*b"0123456789", *b"abcdefghijklmnopqrstuvwxyz", *b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = False
    table[:128][between] = SPACE
    return table


def normalised(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts, each followed by one space, and each text's first and last byte among them."""
    # The added line end keeps the last word of a text apart from the next text.
    ended = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "\n", "")
    offsets = offsets_of(pc.binary_length(ended).to_numpy())
    data = np.frombuffer(ended.buffers()[2], np.uint8, offsets[-1]) if len(ended) else np.empty(0, np.uint8)
    data = word_bytes()[data]
    kept = data != SPACE
    kept[1:] |= data[:-1] != SPACE
    return data[kept], offsets_of(kept)[offsets]


def hashed_grams(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of every run of 1 to ``longest`` words, the texts' offsets in them, and their numbers of words."""
    data, bounds = normalised(texts)
    ends = np.flatnonzero(data == SPACE)
    starts = np.concatenate([[0], ends[:-1] + 1]).astype(np.int64)[: len(ends)]
    words = np.searchsorted(ends, bounds)
    text_of = np.repeat(np.arange(len(texts)), np.diff(words))
    sums = RunningSums(data)
    found, owners = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for size in range(1, longest + 1):
        first = np.arange(max(0, len(ends) - size + 1))
        first = first[text_of[first] == text_of[first + size - 1]]
        found.append(sums.between(starts[first], ends[first + size - 1]).astype(np.int64) % buckets)
        owners.append(text_of[first])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable") if longest > 1 else slice(None)
    return np.concatenate(found)[order], offsets_of(np.bincount(owner, minlength=len(texts))), np.diff(words)


def features(rows: DataFrame, text: str, longest: int = LONGEST, buckets: int = BUCKETS) -> DataFrame:
    """Every row's other columns with ``n_words`` and ``buckets``, those of its n-grams."""
    rest = [c for c in rows.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text, PIECE):
            found, offsets, n_words = hashed_grams(batch.column(text), longest, buckets)
            lists = pa.ListArray.from_arrays(offsets.astype(np.int32), found.astype(np.int32))
            yield pa.record_batch([*(batch.column(c) for c in rest), pa.array(n_words), lists], names=[*rest, "n_words", "buckets"])

    schema = rows.select(*rest).schema.add("n_words", "long").add("buckets", ArrayType(IntegerType()))
    return rows.mapInArrow(run, schema)


def bucket_counts(found: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all rows lie in each bucket; what reaches the driver is one row for each."""
    counts = np.zeros(buckets, np.int64)
    for row in found.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect():
        counts[row["bucket"]] = row["count"]
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over its share in the source, rounded down."""
    n, all_source, all_target = len(source), int(source.sum()), int(target.sum())
    ratios = [(t + 1) * (all_source + n) / ((s + 1) * (all_target + n)) for s, t in zip(source.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def weighted(found: DataFrame, gain: np.ndarray) -> DataFrame:
    """The rows of ``features`` with ``n_features`` and ``weight`` in place of their buckets."""
    rest = [c for c in found.columns if c != "buckets"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("buckets")
            sizes = pc.list_value_length(lists).to_numpy().astype(np.int64)
            sums = offsets_of(gain[lists.flatten().to_numpy()])[offsets_of(sizes)]
            yield pa.record_batch(
                [*(batch.column(c) for c in rest), pa.array(sizes), pa.array(np.diff(sums))], names=[*rest, "n_features", "weight"]
            )

    return found.mapInArrow(run, found.select(*rest).schema.add("n_features", "long").add("weight", "long"))


def ranked(rows: DataFrame, *order) -> DataFrame:
    """The rows with ``rank``, their place in the given order from 1, found without one sorting task."""
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id())
    # Stored, so that the places of a lost part do not change.
    placed = stored(placed.withColumn("_part", F.shiftright("_id", 33)), "ranked")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    starts = placed.groupBy("_part").agg(F.count("*").alias("_n")).select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    rank = F.col("_start") + F.col("_id").bitwiseAND((1 << 33) - 1) + 1
    return placed.join(F.broadcast(starts), "_part").withColumn("rank", rank).select(*rows.columns, "rank")


def resample(
    docs: DataFrame,
    target: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    longest: int = LONGEST,
    buckets: int = BUCKETS,
    min_words: int = MIN_WORDS,
    percent: int = DRAWN_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """One row for each row of ``docs``: its key, ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the documents with ``min_words`` words, ``percent`` of a hundred are
    drawn, the highest scores first. Others have no rank. ``target`` holds a
    column of the same name ``text``. Keys are integers.
    """
    ship_library(docs.sparkSession)
    rows = docs.select(docs[key].cast("long").alias("key"), docs[text].alias("text"))
    found = stored(features(rows, "text", longest, buckets), "hashed-grams")
    wanted = features(target.select(target[text].alias("text")), "text", longest, buckets)
    gain = gains(bucket_counts(found, buckets), bucket_counts(wanted, buckets))

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = stored(weighted(found, gain).withColumn("score", F.col("weight") + noise), "scores")

    eligible = F.col("n_words") >= min_words
    n_drawn = scored.where(eligible).count() * percent // 100
    order = ranked(scored.where(eligible), F.desc("score"), F.asc("key"))
    drawn = order.withColumn("rank", F.when(F.col("rank") <= n_drawn, F.col("rank")))
    others = scored.where(~eligible).withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(others).select(F.col("key").alias(key), "n_features", "weight", "score", "rank")
