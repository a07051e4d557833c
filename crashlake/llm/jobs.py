"""The corpus operators applied to the tables of a folder.

Each job takes a session and the folder that holds ``documents``, ``pages``
and ``benchmark`` as Parquet, and returns one row for each document or page.
Results carry digests of long outputs instead of the outputs themselves.
Tokenizer files are read from the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.llm import byte_bpe, curve_shards, fill_middle, importance_sample, line_dedup, line_rules, main_text
from crashlake.llm import near_dedup, ngram_join, phrase_index, secret_links, token_blocks

N_SHARDS = 40
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 1


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Figures of every document's text, and whether the line rules keep it."""
    judged = line_rules.clean_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_share"
    )


def curve_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, dealt along a curve through language, source and length."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    rows = table(spark, folder, "documents").select(
        "doc_id", size.alias("size"), crc.alias("text_crc32"), "lang", "source", "n_chars"
    )
    dealt = curve_shards.shard_by_curve(rows, ["lang", "source", "n_chars"], "doc_id", N_SHARDS)
    return dealt.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return main_text.extract(pages).withColumn("n_chars", F.length("text").cast("long"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-equal texts and number of links of every document."""
    return ngram_join.similar_texts(table(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and a digest of those items."""
    found = phrase_index.find_passages(
        table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark")
    )
    items = F.array_sort(F.array_distinct(F.transform("passages", lambda p: p["item_id"].cast("string"))))
    hit = F.size(F.array_distinct(F.flatten("passages.places"))).cast("long")
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers and places of secrets in every document."""
    found = secret_links.find_secrets(table(spark, folder, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("strong", 256).alias("base_sha256"), "spans")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's ids, written to packed files and read back: place, number and checksum."""
    files = token_blocks.write_ids(
        table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER), end_id=WORD_END_ID
    )
    return token_blocks.read_ids(files).withColumnRenamed("key", "doc_id")


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, those dropped as shared, and a digest of the rest."""
    kept = line_dedup.drop_shared_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of ids of every document, and digests of the ids and of the text they decode to."""
    coded = byte_bpe.encode_and_decode(table(spark, folder, "documents"), tokenizer_file(BYTE_RANKS))
    return coded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of every document by its likeness to the benchmark, and the order of those drawn."""
    return importance_sample.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-equal texts of every document, and whether it stays as the group's first."""
    found = near_dedup.near_duplicates(table(spark, folder, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def middle_filling(spark: SparkSession, folder: str) -> DataFrame:
    """Cuts and form of every document's fill-in-the-middle example, and digests of it and of the text rebuilt from it."""
    made = fill_middle.fill_in_middle(table(spark, folder, "documents"))
    text = fill_middle.restored(F.col("output"), F.col("form"))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(text, 256).alias("restored_sha256"),
    )
