"""Standardizing makes and colours through alias dictionaries.

Dictionaries are data: two-column tables (alias, canonical name) that users
can replace. Lookups are exact; there is no fuzzy or prefix matching. An
alias with two owners resolves to the owner that sorts first, so a lookup
never multiplies rows (``audit_dictionary`` reports such defects).

Both lookups stay narrow when the dictionary is small: makes go through a
broadcast join and colours through a map literal, each only after the
dictionary's size has been checked. Past the bound, makes use a shuffled
join and colours are resolved once per distinct spelling and joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.functions.cells import WHITESPACE, WS_CLASS, barrier, ident, strip_sql

# Largest make dictionary that is broadcast to every task.
BROADCAST_ROW_LIMIT = 100_000
# Largest colour dictionary that is inlined into the plan as a map literal.
MAP_LITERAL_LIMIT = 10_000

# Separators between the parts of a colour text: slash, backslash, or the
# word AND or an ampersand with whitespace on both sides.
COLOR_SEPARATOR = f"/|\\\\|[{WS_CLASS}]+(AND|&)[{WS_CLASS}]+"


def resolved_aliases(aliases: DataFrame, target: str) -> DataFrame:
    """One row per alias (as stored), taking the smallest target when it has two."""
    return aliases.groupBy("alias").agg(F.min(target).alias(target))


def make_key(raw_col: str) -> Column:
    return F.expr(f"upper({strip_sql(ident(raw_col))})")


def standardize_makes(df: DataFrame, raw_col: str, aliases: DataFrame, out_col: str = "make") -> DataFrame:
    """Add ``out_col``: the maker whose alias equals the stripped, upper-cased raw value."""
    table = resolved_aliases(aliases, "make").select(
        F.col("alias").alias("_make_alias"), F.col("make").alias(out_col)
    )
    if table.count() <= BROADCAST_ROW_LIMIT:
        table = F.broadcast(table)
    keyed = df.withColumn("_make_key", make_key(raw_col))
    return keyed.join(table, keyed["_make_key"] == table["_make_alias"], "left").drop(
        "_make_key", "_make_alias"
    )


def color_parts(raw: Column) -> Column:
    """Upper-cased colour text split into stripped parts."""
    # A slash is a separator too. Splitting at one needs no pattern, which would be compiled again for every text.
    slashed = F.regexp_replace(F.upper(raw), COLOR_SEPARATOR, "/")
    return F.transform(F.split(slashed, "/"), lambda p: F.btrim(p, F.lit(WHITESPACE)))


def _pick_two(names: Column) -> tuple[Column, Column]:
    kept = F.array_distinct(F.filter(names, lambda x: x.isNotNull()))
    return F.get(kept, 0), F.get(kept, 1)


def standardize_colors(
    df: DataFrame,
    raw_col: str,
    aliases: DataFrame,
    out_cols: tuple[str, str] = ("color", "color_secondary"),
) -> DataFrame:
    """Add the first two distinct known colours named in ``raw_col``, in order."""
    table = resolved_aliases(aliases, "color")
    if table.count() <= MAP_LITERAL_LIMIT:
        pairs = [(r["alias"], r["color"]) for r in table.collect()]
        lookup = F.create_map(*[F.lit(x) for kv in pairs for x in kv]) if pairs else None
        if lookup is None:
            return df.withColumn(out_cols[0], F.lit(None).cast("string")).withColumn(
                out_cols[1], F.lit(None).cast("string")
            )
        names = F.transform(color_parts(F.col(raw_col)), lambda p: F.try_element_at(lookup, p))
        present = F.expr(strip_sql(ident(raw_col))).isNotNull()
        # The barrier keeps the names from being looked up again for every use of a colour.
        named = barrier(df.withColumn("_names", F.when(present, F.array_distinct(F.filter(names, lambda x: x.isNotNull())))))
        picked = named.withColumn(out_cols[0], F.get("_names", 0)).withColumn(out_cols[1], F.get("_names", 1))
        return picked.drop("_names")
    # Large dictionary: resolve each distinct spelling once, then join back.
    spellings = df.select(F.col(raw_col).alias("_raw")).where(F.col("_raw").isNotNull()).distinct()
    parts = spellings.select("_raw", F.posexplode(color_parts(F.col("_raw"))).alias("_pos", "_part"))
    hits = parts.join(table, parts["_part"] == table["alias"], "inner")
    resolved = hits.groupBy("_raw").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_pos", "color"))), lambda s: s["color"]).alias("_names")
    )
    first, second = _pick_two(F.col("_names"))
    resolved = resolved.select("_raw", first.alias(out_cols[0]), second.alias(out_cols[1]))
    return df.join(resolved, df[raw_col] == resolved["_raw"], "left").drop("_raw")
