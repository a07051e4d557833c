"""Cell rules over generated cells: values written out in every accepted form, and forms broken in one place."""

from __future__ import annotations

import datetime as dt
import random
import sys

from crashlake.functions.cells import CellSpec, trim_sql, type_cells
from crashlake.plans import typing

SPACES = [c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace()]


def typed(spark, rule, *columns):
    """Value and error of each row of cells under a rule."""
    names = [f"c{i}" for i in range(len(columns))]
    rows = spark.createDataFrame(list(enumerate(zip(*columns, strict=True))), f"k int, c struct<{', '.join(f'{n}: string' for n in names)}>")
    out = type_cells(rows.select("k", "c.*"), ["k"], [CellSpec("v", rule, tuple(names))]).orderBy("k").collect()
    return [(r["v"], r["v__err"]) for r in out]


def padded(texts):
    return [SPACES[i % len(SPACES)] + t + SPACES[(7 * i) % len(SPACES)] for i, t in enumerate(texts)]


def test_every_kind_of_white_space_is_stripped_from_text(spark):
    inner = [f"0{a}b{a}{a}c" for a in SPACES if a not in "\r\n"]
    blank = [a + b for a, b in zip(SPACES, reversed(SPACES), strict=True)]
    assert typed(spark, "text", padded(inner) + blank + [None]) == [(t, None) for t in inner] + [(None, None)] * (len(blank) + 1)


def test_integers_come_back_from_their_digits(spark):
    draw = random.Random(1)
    numbers = [draw.randint(-(2**63), 2**63 - 1) >> draw.randint(0, 62) for _ in range(60)]
    forms = [f"{'-' if n < 0 else draw.choice(['', '+'])}{'0' * draw.randint(0, 3)}{abs(n)}" for n in numbers]
    assert typed(spark, "int", padded(forms)) == [(n, None) for n in numbers]
    beyond = [str(sign * (2**63 + k)) for sign in (1, -1) for k in (1, 10**5)]
    assert typed(spark, "int", beyond) == [(None, "out_of_range")] * 4
    broken = [f"4{c}2" for c in ", _.eE-+x/'" + chr(0x669)]
    assert typed(spark, "int", broken) == [(None, "not_an_integer")] * len(broken)


def test_reals_come_back_from_their_shortest_form(spark):
    draw = random.Random(2)
    numbers = [draw.uniform(-1, 1) * 10.0 ** draw.randint(-30, 30) for _ in range(60)]
    assert typed(spark, "real", padded(map(repr, numbers))) == [(n, None) for n in numbers]
    endless = [f"{sign}{word}" for sign in ("", "+", "-") for word in ("NaN", "INF", "infinity", f"{10**5}e{305}")]
    assert typed(spark, "real", endless) == [(None, "not_finite")] * len(endless)
    broken = [f"8{c}25" for c in ",_ xdf/'"] + ["e5", ".", "-", "6e", "7.5.", "0b1"]
    assert typed(spark, "real", broken) == [(None, "not_a_number")] * len(broken)


def test_only_the_two_words_are_booleans(spark):
    def cases(word):
        return ["".join(c.upper() if i >> k & 1 else c for k, c in enumerate(word)) for i in range(1 << len(word))]

    for word in ("true", "false"):
        assert typed(spark, "bool", padded(cases(word))) == [(word == "true", None)] * (1 << len(word))
        shorter = [word[:k] + word[k + 1 :] for k in range(len(word))]
        assert typed(spark, "bool", shorter) == [(None, "not_a_boolean")] * len(word)


def moments(n):
    """Moments over 200 years, with each hour that daylight saving skips or repeats in the session's zone."""
    draw = random.Random(3)
    found = [dt.datetime(1900, 1, 1) + dt.timedelta(seconds=draw.randrange(200 * 365 * 86400)) for _ in range(n)]
    return found + [dt.datetime(2023, m, d, h, 30) for m, d in ((3, 12), (11, 5)) for h in range(4)]


def written(at, pad=""):
    hour = at.hour % 12 or 12
    return f"{at.month:{pad}}/{at.day:{pad}}/{at.year} {hour:{pad}}:{at:%M:%S} {'AP'[at.hour // 12]}M"


def test_datetimes_keep_their_wall_clock_time(spark):
    every = moments(60)
    forms = [written(at, "02" if i % 2 else "") for i, at in enumerate(every)]
    forms = [f.lower() if i % 3 else f for i, f in enumerate(forms)]
    assert typed(spark, "datetime", padded(forms)) == [(at, None) for at in every]
    assert typed(spark, "date", forms) == [(at.date(), None) for at in every]
    assert typed(spark, "time", forms) == [(f"{at:%H:%M:%S}", None) for at in every]


def test_datetimes_with_one_field_out_of_range_are_errors(spark):
    good = {"month": "6", "day": "30", "year": "2021", "hour": "11", "minute": "05", "second": "59", "half": "PM"}
    wrong = {"month": ["0", "14", ""], "day": ["31", "0"], "year": ["21", "0000"], "hour": ["0", "13"], "minute": ["60", "5"], "second": ["61", ""], "half": ["", "XM"]}
    cells = ["{month}/{day}/{year} {hour}:{minute}:{second} {half}".format(**good | {k: v}) for k, values in wrong.items() for v in values]
    cells += [at.isoformat(sep) for at in moments(2) for sep in " T"]
    assert typed(spark, "datetime", cells) == [(None, "not_a_datetime")] * len(cells)


def test_clock_text_is_padded_to_four_digits(spark):
    times = [(h, m) for h in range(24) for m in (0, 4, 37)]
    for form in ("{h}:{m}", "{h:02}:{m:02}", "{h}{m:02}"):
        assert typed(spark, "clock", [form.format(h=h, m=m) for h, m in times]) == [(f"{h:02}{m:02}", None) for h, m in times]
    others = ["9999", "noon", "1:2:3", "11:05 am", "00715", "-5", "a:b"]
    assert typed(spark, "clock", padded(others)) == [(t, None) for t in others]


def test_the_clock_text_wins_over_the_merged_time(spark):
    day = dt.datetime(2022, 7, 9)
    merged = [day, day.replace(hour=6, minute=41, second=13), None]
    clocks = {"0000": "00:00:00", "1906": "19:06:00", "5:9": "05:09:00", "2460": None, "4000": None, "dusk": None, "": None}
    rows = [(m, c) for m in merged for c in clocks]
    # Midnight stands for no time, unless the clock text says so itself.
    fallback = {merged[0]: None, merged[1]: "06:41:13", None: None}
    found = typed(spark, "resolved", [m and written(m) for m, _ in rows], [c for _, c in rows])
    assert [v for v, _ in found] == [clocks[c] or fallback[m] for m, c in rows]


def test_typing_many_columns_stays_compiled(spark):
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "65535")
    typed(spark, "int", ["1"])
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_long_scans_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(typing, "TASK_RECORDS", 5)
    rows = spark.range(100, numPartitions=9).selectExpr("id file_id", "id record_no")
    assert typing.spread_for_typing(rows).rdd.getNumPartitions() == 20


def test_cells_are_trimmed_like_python_strings(spark):
    cells = ["", " ", "a", " a", "a ", "a b", "\x1fa", "a　", " é", "é", "a\x7f", "\x7f", "~", "!", "\x00a", "a b\t"]
    rows = spark.createDataFrame([(c,) for c in cells], "c string")
    assert [r[0] for r in rows.selectExpr(trim_sql("c")).collect()] == [c.strip() for c in cells]
