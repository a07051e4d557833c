"""Importance resampling and fill-in-the-middle examples, against plain Python versions on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import math
import re
import string
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlake.llm import fill_middle, importance_sample
from crashlake.llm.prefix_crc import LANE, RunningSums

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
TEXTS = [
    None, "", " ", "\n", "\n\n", "a", "a\n", "One two\nthree", "x <S> y\nz", "É ß\r\n\n日本 Q9", "no end" * 900, "half <P\n<S\n<",
    *(" ".join(f"W{(i * k) % 17}" for k in range(15 + i)) + "\n" * (i % 3) for i in range(40)),
]


def documents(spark, texts):
    return spark.createDataFrame([(i * 3, t, "clash", 5) for i, t in enumerate(texts)], "doc_id long, text string, n string, score int")


@pytest.mark.parametrize("n", [0, 1, LANE - 1, LANE, LANE + 1, 5000])
def test_crc_of_stretches_equals_zlib(n):
    random = np.random.default_rng(n)
    data = random.integers(0, 256, n, dtype=np.uint8)
    starts, ends = np.sort(random.integers(0, n + 1, (300, 2)), axis=1).T
    assert RunningSums(data).between(starts, ends).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]


@pytest.mark.parametrize("longest", [1, 3])
def test_weights_and_draw_equal_a_plain_count(spark, longest):
    def buckets(text):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        runs = [" ".join(w[i : i + k]) for k in range(1, longest + 1) for i in range(len(w) - k + 1)]
        return len(w), [zlib.crc32(r.encode()) % 100 for r in runs]

    target = ["w1 w2 w3", None, "É q9"]
    own = [buckets(t) for t in TEXTS]
    s = collections.Counter(b for _, bs in own for b in bs)
    t = collections.Counter(b for x in target for b in buckets(x)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 100) / ((s[b] + 1) * (t.total() + 100)))) for b in range(100)]
    expected, order = {}, []
    for i, (n_words, bs) in enumerate(own):
        h = int(hashlib.sha256(f"2024:{i * 3}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in bs)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        expected[i * 3] = [len(bs), weight, score, None]
        if n_words >= 20:
            order.append((-score, i * 3))
    for rank, (_, doc) in enumerate(sorted(order)[: len(order) * 40 // 100], start=1):
        expected[doc][3] = rank
    table = spark.createDataFrame([(x,) for x in target], "text string")
    found = importance_sample.resample(documents(spark, TEXTS), table, longest=longest, buckets=100, percent=40)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found.collect()} == expected


def test_resampling_of_empty_tables(spark):
    nothing = documents(spark, TEXTS[:0])
    assert importance_sample.resample(nothing, nothing).count() == 0
    assert importance_sample.resample(documents(spark, [None, "a"]), nothing).where("rank is not null").count() == 0


@pytest.mark.parametrize("rate", [100, 60])
def test_middles_are_cut_at_lines_and_texts_come_back(spark, rate):
    made = fill_middle.fill_in_middle(documents(spark, TEXTS), rate=rate)
    forms = set()
    for row in made.withColumn("back", fill_middle.restored(F.col("output"), F.col("form"))).collect():
        text = TEXTS[row.doc_id // 3] or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = hashlib.sha256(f"7:{row.doc_id}".encode()).hexdigest()
        h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
        first, second = sorted(x % (len(lines) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(x) for x in (lines[:first], lines[first:second], lines[second:]))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
            want = ("plain", None, None, text)
        elif h[3] % 100 < 50:
            want = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            want = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (row.form, row.prefix_chars, row.middle_chars, row.output) == want
        assert (row.n, row.back) == (len(lines), text)
        forms.add(row.form)
    assert forms == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(documents(spark, TEXTS[:0])).count() == 0
