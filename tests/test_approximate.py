"""Approximate reports checked against exact answers, within their stated error."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from crashlake import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_spellings_within_five_percent(spark, data_dir, folder):
    root = str(data_dir / folder)
    exact = {(r["field"], r["scope"], r["year"]): r["distinct_raw"] for r in jobs.dictionary_coverage(spark, root).collect()}
    estimates = {(r["field"], r["scope"], r["year"]): r["estimate"] for r in jobs.approx_distinct_spellings(spark, root).collect()}
    assert set(estimates) == set(exact)
    for key, n in exact.items():
        assert abs(estimates[key] - n) <= 0.05 * n, (key, estimates[key], n)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_age_quantiles_within_one_percent_of_rank(spark, data_dir, folder):
    root = str(data_dir / folder)
    ages = defaultdict(list)
    for r in jobs.build_parties(spark, root).where("stated_age IS NOT NULL").select("party_type", "stated_age").collect():
        ages[r["party_type"]].append(r["stated_age"])
    for values in ages.values():
        values.sort()
    rows = jobs.approx_age_quantiles(spark, root).collect()
    assert {r["party_type"] for r in rows} == set(ages)
    for r in rows:
        values = ages[r["party_type"]]
        n = len(values)
        target = math.ceil(r["q"] * n)
        # 1-based ranks held by the returned age; it must be an observed value.
        first, last = bisect_left(values, r["age"]) + 1, bisect_right(values, r["age"])
        assert first <= last, (r, "not an observed age")
        slack = 0.01 * n
        assert first - slack <= target <= last + slack, (r, target, first, last)
