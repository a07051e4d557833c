"""Near-duplicate groups against a comparison of all pairs of small made-up texts."""

from __future__ import annotations

import itertools
import string

import numpy as np
import pytest

from crashlake.llm import near_dedup

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sets_of(texts):
    out = []
    for text in texts:
        w = (text or "").translate(LOWER).split()  # the made-up texts hold no other white space than ASCII's
        out.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    return out


def groups_of(sets):
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return group


def found_groups(spark, texts):
    table = spark.createDataFrame([(i * 3, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, id string")
    found = {r.doc_id // 3: r for r in near_dedup.near_duplicates(table).collect()}
    assert len(found) == len(texts)
    return [found[i].n_shingles for i in range(len(texts))], [found[i].component_id // 3 for i in range(len(texts))]


@pytest.mark.parametrize("region", [400, 5])
def test_groups_equal_all_pairs(spark, monkeypatch, region):
    # With small regions, crowds of near copies are compared in chunks and by visits.
    monkeypatch.setattr(near_dedup, "REGION", region)
    random = np.random.default_rng(4)
    texts = [None, "", " \n", "one", "ONE ", "one two", "É one", "é one", "a a a a a a a a", "a a a a a a"]
    for _ in range(12):
        base = [f"w{i}" for i in random.integers(0, 500, 120)]
        for _ in range(int(random.integers(1, 25))):
            own = list(base)
            for place in random.integers(0, 120, int(random.integers(0, 4))):
                own[place] = f"x{random.integers(1000)}"
            texts.append(" ".join(own).upper() if random.random() < 0.3 else " ".join(own) + "\n")
    sets = sets_of(texts)
    assert found_groups(spark, texts) == ([len(s) for s in sets], groups_of(sets))


def test_a_chain_of_small_changes_is_one_group(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[i : i + 200]) for i in range(0, 200, 8)]
    assert found_groups(spark, texts)[1] == [0] * len(texts)
    assert found_groups(spark, [None, ""]) == ([0, 0], [0, 1])
    assert found_groups(spark, []) == ([], [])
