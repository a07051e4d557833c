"""Find passages of a test set in training texts through a positional inverted index.

A test item is searched as all its windows of ten consecutive words. Terms are
counted over the whole corpus first. The index then stores the postings
(document, position) of each window's two rarest terms, since the rare ones
decide. Shifting a posting back by its term's place in the item gives the
place where the item would begin, and a document can only hold a window if
postings of both terms agree on it. Those few alignments are then compared
word for word.

``find_passages`` returns these exact matches. ``find_nearby`` returns
proximity matches: places where all words of a window stand close together in
any order, with other words between them.

Everything is DataFrame operations. Words are runs of ASCII letters and digits
and of all other characters beyond ASCII, with A-Z in lower case. NULL texts
have no words. Rows with equal ids are checked one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlake.llm.files import stored
from crashlake.llm.text_columns import ascii_lower

WINDOW_WORDS = 10
#: Words of a text that a proximity match may take up.
NEAR_WORDS = 15
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Test terms sent to all tasks at once; with more, the join is left to Spark.
MAX_SENT_TERMS = 200_000


def words(text: Column) -> Column:
    return F.filter(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NOT_WORD), lambda w: w != "")


def _small(table: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(table) if rows <= MAX_SENT_TERMS else table


def rare_terms(item_terms: DataFrame, frequencies: DataFrame, window: int) -> DataFrame:
    """The two rarest terms of each window: ``item``, ``first`` (its place in the item), ``place`` and ``term``.

    Ties go to the earlier place. A term that no document holds is the rarest
    of all, so its windows cost nothing further.
    """
    counted = item_terms.join(frequencies, "term", "left").fillna(0, ["uses"])
    spans = counted.select(
        "*",
        F.explode(F.sequence(F.greatest(F.lit(0), F.col("place") - window + 1), F.least("place", F.greatest(F.lit(0), F.col("n_words") - window)))).alias("first"),
    )
    by_rarity = Window.partitionBy("item", "first").orderBy("uses", "place")
    ranked = spans.withColumn("rank", F.row_number().over(by_rarity))
    return ranked.where("rank <= 2").select("term", "item", "first", "place", "n_words")


def build_index(
    docs: DataFrame, items: DataFrame, key: str, text: str, item_key: str, item_text: str, window: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The test items, their rare terms, and the postings (``id``, ``position``, ``term``) of those terms."""
    tests = items.select(items[item_key].alias("item_id"), words(items[item_text]).alias("item_words"))
    tests = tests.where(F.size("item_words") > 0).distinct()
    tests = tests.withColumn("item", F.xxhash64(F.col("item_id").cast("string"), F.array_join("item_words", " ")))
    tests = stored(tests, "test-items")
    item_terms = tests.select("item", F.size("item_words").alias("n_words"), F.posexplode("item_words").alias("place", "term"))

    vocabulary = item_terms.select("term").distinct()
    tokens = docs.select(F.explode(words(docs[text])).alias("term"))
    n_terms = vocabulary.count()
    frequencies = tokens.join(_small(vocabulary, n_terms), "term").groupBy("term").agg(F.count("*").alias("uses"))
    rare = stored(rare_terms(item_terms, frequencies, window), "test-terms")

    postings = docs.select(docs[key].alias("id"), F.posexplode(words(docs[text])).alias("position", "term"))
    index = stored(postings.join(_small(rare.select("term").distinct(), n_terms), "term"), "postings")
    return tests, rare, index


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Every row of ``docs`` with ``n_words`` and ``passages``.

    ``passages`` lists each item with a window in the text and the places of
    the words that its windows cover, counted from 0. It is empty for a clean
    text. An item of fewer words than a window is searched whole; one without
    words is never found. Items with equal ids are searched one by one.
    """
    tests, rare, index = build_index(docs, items, key, text, item_key, item_text, window)
    places = rare.select("term", "item", "place", "n_words").distinct()
    aligned = (
        index.join(_small(places, places.count()), "term")
        .groupBy("id", "item", (F.col("position") - F.col("place")).alias("begin"), "n_words")
        .agg(F.count("*").alias("agreeing"))
        .where(F.col("agreeing") >= F.least(F.lit(2), F.col("n_words")))
    )
    wanted = aligned.join(_small(tests, tests.count()), "item").groupBy("id").agg(
        F.collect_list(F.struct("item_id", "begin", "item_words")).alias("_begins")
    )

    def covered(candidate: Column) -> Column:
        """Places in the text of the words that the item's windows cover at one alignment."""
        own, begin = candidate["item_words"], candidate["begin"]
        size = F.least(F.lit(window), F.size(own))
        first, last = F.greatest(F.lit(0), -begin), F.least(F.size(own), F.size("_words") - begin) - size
        starts = F.filter(
            F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>")),
            lambda i: F.slice(own, i + 1, size) == F.slice(F.col("_words"), begin + i + 1, size),
        )
        return F.array_distinct(F.flatten(F.transform(starts, lambda i: F.sequence(begin + i, begin + i + size - 1))))

    passages = F.filter(
        F.transform("_begins", lambda c: F.struct(c["item_id"].alias("item_id"), covered(c).alias("places"))),
        lambda p: F.size(p["places"]) > 0,
    )
    joined = docs.join(wanted.withColumnRenamed("id", "_id"), F.col(key) == F.col("_id"), "left")
    none = F.array().cast(f"array<struct<item_id:{tests.schema['item_id'].dataType.simpleString()},places:array<int>>>")
    return (
        joined.withColumn("_words", words(F.col(text)))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("passages", F.when(F.col("_begins").isNull(), none).otherwise(passages))
        .drop("_id", "_begins", "_words")
    )


def find_nearby(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    within: int = NEAR_WORDS,
) -> DataFrame:
    """Proximity matches: one row for each document and item, with ``begin`` and ``n_windows``.

    A window matches where ``within`` consecutive words of the text hold each
    of its different words, in any order. ``begin`` is the place of the first
    such stretch and ``n_windows`` the number of the item's windows that
    match. Documents without a match, NULL texts and items without words give
    no rows. Rows with equal keys count as one document. The columns of the
    keys are named as in the inputs.
    """
    tests, rare, index = build_index(docs, items, key, text, item_key, item_text, window)
    terms = rare.select("item", "first", "term").distinct()
    needed = terms.groupBy("item", "first").agg(F.count("*").alias("needed"))
    sought = terms.join(needed, ["item", "first"])

    # Cells overlap by half, so that every stretch lies whole inside one of them.
    cell = F.floor(F.col("position") / within).cast("int")
    candidates = (
        index.select("id", "term", F.explode(F.array(cell - 1, cell)).alias("cell")).where("cell >= 0").distinct()
        .join(_small(sought, sought.count()), "term")
        .groupBy("id", "item", "first", "cell", "needed")
        .agg(F.count("*").alias("found"))
        .where("found = needed")
    )
    own = F.array_distinct(F.slice("item_words", F.col("first") + 1, window))
    windows = tests.join(needed.select("item", "first"), "item").select("item", "first", "item_id", own.alias("own"))
    wanted = candidates.join(_small(windows, windows.count()), ["item", "first"]).groupBy("id").agg(
        F.collect_list(F.struct("item", "item_id", "first", "cell", "own")).alias("candidates")
    )

    def begin(c: Column) -> Column:
        """The first place in the cell from which a stretch holds the whole window; NULL without one."""
        starts = F.sequence(c["cell"] * within, c["cell"] * within + within - 1)
        holds = F.filter(starts, lambda s: F.size(F.array_except(c["own"], F.slice(F.col("words"), s + 1, within))) == 0)
        return F.get(holds, F.lit(0))

    texts = docs.select(docs[key].alias("id"), words(docs[text]).alias("words")).join(wanted, "id")
    matches = F.transform("candidates", lambda c: F.struct(c["item"], c["item_id"], c["first"], begin(c).alias("begin")))
    found = texts.select("id", F.inline(F.filter(matches, lambda m: m["begin"].isNotNull())))
    return found.groupBy(F.col("id").alias(key), F.col("item_id").alias(item_key), "item").agg(
        F.min("begin").alias("begin"), F.count_distinct("first").alias("n_windows")
    ).drop("item")
