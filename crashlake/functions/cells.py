"""Cell rules as staged Spark SQL expressions.

Every rule reads a stripped string cell and yields a typed value and an
error word (NULL when the cell is fine). A blank cell is NULL with no error
under every rule; a cell that does not fit gives a NULL value with an error
beside it, never a silent NULL.

Rules are written as short stages (strip, test the shape, parse, finish)
that ``type_cells`` applies as successive projections. Each stage names its
intermediate results, so a regex or a parse runs once per cell, and a table
of 78 typed columns stays a few flat projections instead of one giant nested
expression. Expressions are SQL text handed to ``selectExpr``: the JVM
parses a whole stage at once, so building a wide projection costs one call,
not one per column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: U+0009-000D, U+001C-0020,
# U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
_WS_RANGES = [
    (0x09, 0x0D), (0x1C, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680),
    (0x2000, 0x200A), (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F),
    (0x3000, 0x3000),
]
WHITESPACE = "".join(chr(cp) for lo, hi in _WS_RANGES for cp in range(lo, hi + 1))
# The same set as a Java regex character class body.
WS_CLASS = "".join(f"\\x{{{lo:04x}}}-\\x{{{hi:04x}}}" for lo, hi in _WS_RANGES)

# Error words.
NOT_AN_INTEGER = "not_an_integer"
OUT_OF_RANGE = "out_of_range"
NOT_A_NUMBER = "not_a_number"
NOT_FINITE = "not_finite"
NOT_A_BOOLEAN = "not_a_boolean"
NOT_A_DATETIME = "not_a_datetime"
EMPTY_KEY = "empty_key"

INT_SHAPE = r"^[+-]?[0-9]+$"
REAL_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
NON_FINITE_WORDS = r"^(?i)[+-]?(nan|inf|infinity)$"
# A whitespace run between the parts of a datetime. The usual single space is
# tried first, as testing a character against the whole class is slow.
_GAP = f"(?: (?=[0-9AaPp])|[{WS_CLASS}]+)"
# M/D/YYYY h:MM:SS AM. Month and hour take an optional leading zero, the day
# an optional leading zero or space; runs of whitespace separate the parts.
DATETIME_SHAPE = (
    r"^(?:1[0-2]|0?[1-9])/(?:3[01]|[12][0-9]|[0 ]?[1-9])/[0-9]{4}"
    f"{_GAP}(?:1[0-2]|0?[1-9]):[0-5][0-9]:[0-5][0-9]{_GAP}[AaPp][Mm]$"
)
DIGITS_UP_TO_FOUR = r"^[0-9]{1,4}$"
FOUR_DIGITS = r"^[0-9]{4}$"
HOUR_COLON_MINUTE = r"^([0-9]{1,2}):([0-9]{1,2})$"
MIDNIGHT = "00:00:00"

# Spark types of rule results.
RULE_TYPES = {
    "text": "string", "int": "bigint", "real": "double", "bool": "boolean",
    "datetime": "timestamp_ntz", "date": "date", "time": "string", "clock": "string",
    "resolved": "string",
}


def lit(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    out = []
    for ch in text:
        if ch == "\\":
            out.append("\\\\")
        elif ch == "'":
            out.append("\\'")
        elif ord(ch) < 0x20 or ord(ch) > 0x7E:
            out.append(f"\\u{ord(ch):04x}")
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


def ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


WS = lit(WHITESPACE)


# ------------------------------------------------- expressions over SQL text


def trim_sql(cell: str) -> str:
    """Strip outer whitespace as Python does.

    Trimming a set of characters walks through the whole text, so cells that
    begin and end with a visible ASCII character are let through.
    """
    last = f"substring({cell}, -1, 1)"
    return f"CASE WHEN {cell} >= '!' AND {cell} < '\\u007f' AND {last} >= '!' AND {last} < '\\u007f' THEN {cell} ELSE btrim({cell}, {WS}) END"


def strip_sql(cell: str) -> str:
    """Strip outer whitespace as Python does; a blank result becomes NULL."""
    return f"nullif({trim_sql(cell)}, '')"


def normalize_clock_sql(s: str) -> str:
    """Four-digit HHMM for digit runs up to four and for H:M text; else unchanged.

    ``s`` must already be stripped.
    """
    hm = lit(HOUR_COLON_MINUTE)
    return (
        f"CASE WHEN {s} RLIKE {lit(DIGITS_UP_TO_FOUR)} THEN lpad({s}, 4, '0') "
        f"WHEN {s} RLIKE {hm} THEN concat(lpad(regexp_extract({s}, {hm}, 1), 2, '0'), "
        f"lpad(regexp_extract({s}, {hm}, 2), 2, '0')) ELSE {s} END"
    )


def valid_clock_sql(clock: str) -> str:
    """True when clock text is four ASCII digits with hour <= 23 and minute <= 59."""
    return (
        f"coalesce({clock} RLIKE {lit(FOUR_DIGITS)} AND try_cast(substring({clock}, 1, 2) AS int) <= 23 "
        f"AND try_cast(substring({clock}, 3, 2) AS int) <= 59, false)"
    )


def resolve_time_sql(clock: str, merged: str) -> str:
    """The clock time when valid (seconds 00), else a non-midnight merged time, else NULL."""
    return (
        f"CASE WHEN {valid_clock_sql(clock)} "
        f"THEN concat(substring({clock}, 1, 2), ':', substring({clock}, 3, 2), ':00') "
        f"WHEN {merged} IS NOT NULL AND {merged} != '{MIDNIGHT}' THEN {merged} END"
    )


def time_case_sql(clock: str, merged: str, resolved: str) -> str:
    """How a time of day was resolved: agree, placeholder, conflict, fallback or no_time."""
    valid = valid_clock_sql(clock)
    clock_hm = f"concat(substring({clock}, 1, 2), ':', substring({clock}, 3, 2))"
    return (
        f"CASE WHEN {resolved} IS NULL THEN 'no_time' "
        f"WHEN {valid} AND {merged} IS NOT NULL AND substring({merged}, 1, 5) = {clock_hm} THEN 'agree' "
        f"WHEN {valid} AND ({merged} IS NULL OR {merged} = '{MIDNIGHT}') THEN 'placeholder' "
        f"WHEN {valid} THEN 'conflict' ELSE 'fallback' END"
    )


# Column forms of the same expressions, for use with the DataFrame API.


def strip(c: str) -> Column:
    """Strip outer whitespace as Python does; a blank result becomes NULL."""
    return F.expr(strip_sql(ident(c)))


def stripped_text(c: str) -> Column:
    """Strip outer whitespace and keep an empty result as ''."""
    return F.expr(f"btrim({ident(c)}, {WS})")


def time_case(clock: str, merged: str, resolved: str) -> Column:
    return F.expr(time_case_sql(ident(clock), ident(merged), ident(resolved)))


# ----------------------------------------------------------------- staged rules
#
# A rule is a function (stripped cell expressions, output name, cell keys) ->
# list of stages; a stage is a list of (column name, SQL expression). Later
# stages refer to earlier results by name. The last stage defines ``name``
# (the value) and ``name__err`` (the error word).

Stage = list[tuple[str, str]]


def _aux(name: str, part: str) -> str:
    return f"{name}__{part}"


def _ref(name: str, part: str) -> str:
    return ident(_aux(name, part))


NO_ERROR = "CAST(NULL AS STRING)"


def rule_text(cells: Sequence[str], name: str, keys: Sequence[str]) -> list[Stage]:
    return [[(name, cells[0]), (_aux(name, "err"), NO_ERROR)]]


def rule_int(cells: Sequence[str], name: str, keys: Sequence[str]) -> list[Stage]:
    s = cells[0]
    ok, p = _ref(name, "ok"), _ref(name, "p")
    return [
        [(_aux(name, "ok"), f"{s} RLIKE {lit(INT_SHAPE)}"), (_aux(name, "p"), f"try_cast({s} AS bigint)")],
        [
            (name, f"CASE WHEN {ok} THEN {p} END"),
            (
                _aux(name, "err"),
                f"CASE WHEN {s} IS NULL THEN NULL WHEN NOT {ok} THEN '{NOT_AN_INTEGER}' "
                f"WHEN {p} IS NULL THEN '{OUT_OF_RANGE}' END",
            ),
        ],
    ]


def rule_real(cells: Sequence[str], name: str, keys: Sequence[str]) -> list[Stage]:
    s = cells[0]
    ok, nf, p = _ref(name, "ok"), _ref(name, "nf"), _ref(name, "p")
    finite = f"({p} IS NOT NULL AND NOT isnan({p}) AND abs({p}) != double('infinity'))"
    return [
        [
            (_aux(name, "ok"), f"{s} RLIKE {lit(REAL_SHAPE)}"),
            (_aux(name, "nf"), f"{s} RLIKE {lit(NON_FINITE_WORDS)}"),
        ],
        [(_aux(name, "p"), f"CASE WHEN {ok} THEN try_cast({s} AS double) END")],
        [
            (name, f"CASE WHEN {finite} THEN {p} END"),
            (
                _aux(name, "err"),
                f"CASE WHEN {s} IS NULL THEN NULL WHEN {nf} THEN '{NOT_FINITE}' "
                f"WHEN NOT {ok} THEN '{NOT_A_NUMBER}' WHEN NOT {finite} THEN '{NOT_FINITE}' END",
            ),
        ],
    ]


def rule_bool(cells: Sequence[str], name: str, keys: Sequence[str]) -> list[Stage]:
    s = cells[0]
    return [
        [(name, f"CASE lower({s}) WHEN 'true' THEN true WHEN 'false' THEN false END")],
        [
            (
                _aux(name, "err"),
                f"CASE WHEN {s} IS NOT NULL AND {ident(name)} IS NULL THEN '{NOT_A_BOOLEAN}' END",
            )
        ],
    ]


def _datetime_stages(s: str, name: str, key: str) -> list[Stage]:
    """Stages ending in ``key__ts`` (timestamp or NULL), ``key__hms`` and ``name__err``.

    Intermediate results are named after the cell (``key``), so several
    columns read from one datetime cell parse it once.
    """
    ok, day, hour, rest, ts, hms = (_ref(key, part) for part in ("ok", "day", "hour", "rest", "ts", "hms"))
    # Once the shape is known, the slashes and colons tell where each part lies.
    from_year = f"substring_index({s}, '/', -1)"
    month_day = f"concat(substring_index({s}, '/', 1), '-', ltrim(substring_index(substring_index({s}, '/', 2), '/', -1)))"
    twelve = f"try_cast(btrim(substring(substring_index({from_year}, ':', 1), 5), {WS}) AS int)"
    return [
        [(_aux(key, "ok"), f"{s} RLIKE {lit(DATETIME_SHAPE)}")],
        [
            (_aux(key, "day"), f"CASE WHEN {ok} THEN concat(left({from_year}, 4), '-', {month_day}) END"),
            (_aux(key, "hour"), f"CASE WHEN {ok} THEN {twelve} % 12 + IF(upper(right({s}, 2)) = 'PM', 12, 0) END"),
            (_aux(key, "rest"), f"CASE WHEN {ok} THEN substring({s}, locate(':', {s}), 6) END"),
        ],
        [(_aux(key, "hms"), f"concat(lpad(CAST({hour} AS string), 2, '0'), {rest})")],
        # There is no year 0.
        [(_aux(key, "ts"), f"CASE WHEN {day} >= '0001' THEN try_cast(concat({day}, ' ', {hms}) AS timestamp_ntz) END")],
        [(_aux(name, "err"), f"CASE WHEN {s} IS NOT NULL AND {ts} IS NULL THEN '{NOT_A_DATETIME}' END")],
    ]


def rule_datetime(cells: Sequence[str], name: str, keys: Sequence[str]) -> list[Stage]:
    stages = _datetime_stages(cells[0], name, keys[0])
    stages[-1].append((name, _ref(keys[0], "ts")))
    return stages


def rule_date(cells: Sequence[str], name: str, keys: Sequence[str]) -> list[Stage]:
    stages = _datetime_stages(cells[0], name, keys[0])
    stages[-1].append((name, f"CAST({_ref(keys[0], 'ts')} AS date)"))
    return stages


def rule_time(cells: Sequence[str], name: str, keys: Sequence[str]) -> list[Stage]:
    """The wall-clock 'HH:MM:SS' of a source datetime, built from its parsed
    fields so no session time zone or daylight-saving rule can move it."""
    stages = _datetime_stages(cells[0], name, keys[0])
    stages[-1].append((name, f"CASE WHEN {_ref(keys[0], 'ts')} IS NOT NULL THEN {_ref(keys[0], 'hms')} END"))
    return stages


def rule_clock(cells: Sequence[str], name: str, keys: Sequence[str]) -> list[Stage]:
    return [[(name, normalize_clock_sql(cells[0])), (_aux(name, "err"), NO_ERROR)]]


def rule_resolved(cells: Sequence[str], name: str, keys: Sequence[str]) -> list[Stage]:
    """Time of day from a datetime cell and a clock cell; never an error."""
    stages = _datetime_stages(cells[0], name, keys[0])
    clock = _aux(keys[1], "clock")
    stages[0].append((clock, normalize_clock_sql(cells[1])))
    merged = f"CASE WHEN {_ref(keys[0], 'ts')} IS NOT NULL THEN {_ref(keys[0], 'hms')} END"
    stages[-1] = [
        (name, resolve_time_sql(ident(clock), f"({merged})")),
        (_aux(name, "err"), NO_ERROR),
    ]
    return stages


RULES = {
    "text": rule_text,
    "int": rule_int,
    "real": rule_real,
    "bool": rule_bool,
    "datetime": rule_datetime,
    "date": rule_date,
    "time": rule_time,
    "clock": rule_clock,
    "resolved": rule_resolved,
}


def barrier(df: DataFrame) -> DataFrame:
    """Pass rows through a one-element generator.

    The optimizer neither merges projections across a generator nor pushes
    a filter on its output below it, so expressions computed before the
    barrier are evaluated once per row instead of being inlined (and copied)
    into every later expression and filter that uses them.
    """
    fields = ", ".join(ident(c) for c in df.columns)
    return df.selectExpr(f"inline(array(struct({fields})))")


#: Bytecodes of a method up to which the JVM compiles it; larger ones stay interpreted.
COMPILED_METHOD = 8000


def keep_methods_compiled(df: DataFrame) -> None:
    """Lower ``spark.sql.codegen.hugeMethodLimit`` to what the JVM compiles.

    Typing many columns would otherwise become one generated method that is
    too large for the JVM to compile. Below the limit Spark splits it up.
    """
    conf = df.sparkSession.conf
    if int(conf.get("spark.sql.codegen.hugeMethodLimit", "65535")) > COMPILED_METHOD:
        conf.set("spark.sql.codegen.hugeMethodLimit", str(COMPILED_METHOD))


@dataclass(frozen=True)
class CellSpec:
    """One output column: its name, its rule and the raw cells it reads."""

    name: str
    rule: str
    cells: tuple[str, ...]


def type_cells(df: DataFrame, keep: Sequence[str], specs: Sequence[CellSpec]) -> DataFrame:
    """Apply rules to cells as a few flat projections.

    Returns ``keep`` columns, then for each spec its value under ``name``,
    its error under ``name__err`` and its stripped first cell under
    ``name__raw`` ('' for a blank cell, NULL for a missing one).
    """
    keep_methods_compiled(df)
    keep = list(keep)
    cell_names = sorted({c for s in specs for c in s.cells})
    stripped = {c: f"_s_{i}" for i, c in enumerate(cell_names)}
    current = df.selectExpr(
        *[ident(k) for k in keep],
        *[f"{trim_sql(ident(c))} AS {ident(stripped[c])}" for c in cell_names],
    )
    plans = {}
    for s in specs:
        # Every rule sees NULL for a blank cell.
        refs = [f"nullif({ident(stripped[c])}, '')" for c in s.cells]
        plans[s.name] = RULES[s.rule](refs, s.name, [stripped[c] for c in s.cells])
    depth = max(len(p) for p in plans.values())
    carried = keep + list(stripped.values())
    for level in range(depth):
        new_exprs, new_names = [], []
        for s in specs:
            # Short rules come last: every projection copies the results of those before it.
            stages = plans[s.name]
            own = level - depth + len(stages)
            if own >= 0:
                for alias, expr in stages[own]:
                    if alias in new_names or alias in carried:
                        continue  # shared by another column reading the same cell
                    new_exprs.append(f"{expr} AS {ident(alias)}")
                    new_names.append(alias)
        current = current.selectExpr(*[ident(c) for c in carried], *new_exprs)
        carried = carried + new_names
    out = [ident(k) for k in keep]
    for s in specs:
        out += [
            f"CAST({ident(s.name)} AS {RULE_TYPES[s.rule]}) AS {ident(s.name)}",
            _ref(s.name, "err") + f" AS {_ref(s.name, 'err')}",
            f"{ident(stripped[s.cells[0]])} AS {_ref(s.name, 'raw')}",
        ]
    return current.selectExpr(*out)
