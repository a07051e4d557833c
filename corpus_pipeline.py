"""Prepare a text corpus for training: clean, deduplicate, decontaminate and encode.

``STAGES`` lists the steps in order. Each takes the session, the documents
that the step before it kept, and the folder of the corpus tables. All but the
last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.llm import jobs
from crashlake.llm.byte_bpe import encode_and_decode
from crashlake.llm.files import stored
from crashlake.llm.line_dedup import drop_shared_lines
from crashlake.llm.line_rules import clean_lines
from crashlake.llm.ngram_join import similar_texts
from crashlake.llm.phrase_index import find_passages


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The documents' own columns, with the length of a changed text corrected."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that are no prose, and documents with too little left."""
    cleaned = clean_lines(docs).where("kept").withColumn("text", F.col("clean_text"))
    return _with_text(cleaned, docs.columns)


def line_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep lines that many documents share in one of them; documents without any text left go."""
    return _with_text(drop_shared_lines(docs), docs.columns).where("n_chars > 0")


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-equal texts."""
    first = similar_texts(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that hold passages of the benchmark."""
    found = find_passages(docs, jobs.table(spark, folder, "benchmark"))
    return found.where(F.size("passages") == 0).select(*docs.columns)


def encoding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return encode_and_decode(docs, jobs.tokenizer_file(jobs.BYTE_RANKS)).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("quality rules", quality),
    ("line dedup", line_duplicates),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each stored before the next one reads it."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
