"""Make and colour lookups against a small made-up dictionary."""

from __future__ import annotations

import pytest

from crashlake.functions import dictionary
from crashlake.functions.dictionary import standardize_colors, standardize_makes
from crashlake.operators.dictionary_audit import audit_dictionary

MAKES = [("ZORRO", "ZORRO"), ("ZR", "ZORRO"), ("ZRX", "ZORREX"), ("TWO", "LATER"), ("TWO", "EARLIER")]
COLORS = [("TEAL", "TEAL"), ("TL", "TEAL"), ("PLUM", "PLUM"), ("PALE-PLUM", "PALE PLUM"), ("OCHRE", "OCHRE"), ("SAND", "SAND")]
SEPARATORS = ("/", "\\", " AND ", " & ", "\tand\u00a0")


def test_makes_are_looked_up_whole(spark):
    aliases = spark.createDataFrame(MAKES, "alias string, make string")
    expected = {"zorro": "ZORRO", "\u3000Zr ": "ZORRO", "ZRX": "ZORREX", "ZRXX": None, "Z R": None, "two": "EARLIER", "": None, None: None}
    found = standardize_makes(spark.createDataFrame([(r,) for r in expected], "make_raw string"), "make_raw", aliases)
    assert {r["make_raw"]: r["make"] for r in found.collect()} == expected


def colour_model(text):
    """The first two different known colours of a text, by plain Python."""
    known, parts = dict(COLORS), [text.upper()]
    for separator in SEPARATORS:
        parts = [piece for part in parts for piece in part.split(separator.upper())]
    names = list(dict.fromkeys(known[p.strip()] for p in parts if p.strip() in known))
    return (*names, None, None)[:2]


@pytest.mark.parametrize("literal_limit", [dictionary.MAP_LITERAL_LIMIT, 0])
def test_colours_of_all_pairs_and_separators(spark, monkeypatch, literal_limit):
    # With a limit of 0, the lookup goes the way of very large dictionaries.
    monkeypatch.setattr(dictionary, "MAP_LITERAL_LIMIT", literal_limit)
    aliases = spark.createDataFrame(COLORS, "alias string, color string")
    words = ["teal", "TL", "Plum", "pale-plum", "fog", ""]
    texts = [a + s + b for s in SEPARATORS for a in words for b in words] + ["TL/fog/plum/sand", "tealandplum", "plum-teal"]
    rows = spark.createDataFrame([(t,) for t in sorted(set(texts))] + [(None,)], "color_raw string")
    found = {r["color_raw"]: (r["color"], r["color_secondary"]) for r in standardize_colors(rows, "color_raw", aliases).collect()}
    assert found == {t: colour_model(t) for t in texts} | {None: (None, None)}


def test_audit_finds_each_defect(spark):
    # Made-up dictionary with one defect of each kind.
    aliases = spark.createDataFrame(
        [("ACME", "ACME"), ("AC", "ACME"), ("AC", "BOLT"), (" acm", "ACME"), ("ZZ", "NOWHERE"), ("AC", "ACME")],
        "alias string, make string",
    )
    names = spark.createDataFrame([("ACME", "make"), ("BOLT", "make"), ("BLACK", "color")], "name string, vocabulary string")
    got = {(r["defect"], r["value"]) for r in audit_dictionary(aliases, "make", names, "make").collect()}
    assert got == {
        ("two_owners", "AC"),
        ("not_normalized", " acm"),
        ("unknown_target", "NOWHERE"),
        ("no_self_alias", "BOLT"),
        ("repeated_pair", "AC"),
    }


def test_colours_are_looked_up_once_for_all_their_uses(spark):
    aliases = spark.createDataFrame([("RED", "RED"), ("WHI", "WHITE")], "alias string, color string")
    raw = spark.createDataFrame([("red and whi",), ("RED/red\\x",), (" ",), (None,), ("x & WHI",)], "raw string").repartition(1)
    named = standardize_colors(raw, "raw", aliases)
    assert {tuple(r) for r in named.collect()} == {
        ("red and whi", "RED", "WHITE"), ("RED/red\\x", "RED", None), (" ", None, None), (None, None, None), ("x & WHI", "WHITE", None)
    }
    used = named.where("color IS NOT NULL AND color_secondary IS NOT NULL").selectExpr("least(color, color_secondary)")
    assert used._jdf.queryExecution().optimizedPlan().toString().count("transform(") == 2  # the parts, then their names
