"""Each stage of the corpus pipeline on a few made-up documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crashlake.llm import jobs

STAGES = dict(corpus_pipeline.STAGES)


def story(seed, n=12):
    """Lines of different sentences, made up for the test."""
    rng = random.Random(seed)
    words = "river stone garden letter winter market engine bridge teacher window silver morning forest island captain".split()
    return "\n".join(" ".join(["The", *rng.choices(words, k=14)]) + f" number {seed * 100 + i}." for i in range(n))


def run(spark, folder, stage, texts):
    docs = jobs.table(spark, folder, "documents")
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = made.select(*[made[f.name] if f.name in made.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in docs.schema])
    found = STAGES[stage](spark, rows, folder)
    if stage != "encoding":
        assert found.columns == docs.columns
    return {r.doc_id: r for r in found.collect()}


@pytest.mark.parametrize("stage", STAGES)
def test_stages_take_empty_tables(spark, small_root, stage):
    assert run(spark, small_root, stage, []) == {}


def test_quality_keeps_prose_and_rejects_empty_texts(spark, small_root):
    found = run(spark, small_root, "quality rules", [story(1), None, "", "| # |\n" * 50])
    assert set(found) == {0} and found[0].text == story(1)


def test_shared_lines_stay_once(spark, small_root):
    shared = "This notice of more than forty characters stands in many documents."
    found = run(spark, small_root, "line dedup", [f"{shared}\n{story(i)}" for i in range(6)] + [shared.upper(), None])
    assert {i: shared in r.text for i, r in found.items() if i < 6} == dict.fromkeys(range(6), False)
    assert found[6].text == shared.upper() and 7 not in found


def test_the_first_of_near_copies_stays(spark, small_root):
    text = story(1, 30)
    found = run(spark, small_root, "near duplicates", [story(2), text, text, text.replace("number 107.", "number 7."), None])
    assert {0, 1} <= set(found) and not {2, 3} & set(found)


def test_documents_with_benchmark_passages_go(spark, small_root):
    column = "text"
    rows = jobs.table(spark, small_root, "benchmark").select(column).where(f"size(split({column}, ' ')) > 12").head(1)
    found = run(spark, small_root, "benchmark decontamination", [story(3), f"{story(4)}\n{rows[0][0]}\n{story(5)}", None])
    assert set(found) == {0, 2}


def test_encoding_covers_every_document(spark, small_root):
    found = run(spark, small_root, "encoding", [story(6), "", None])
    assert found[0].n_tokens > 50 and found[1].n_tokens == found[2].n_tokens == 0
