"""Auditing the alias dictionaries before they are used for lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.functions.cells import strip_sql, ident


def audit_dictionary(aliases: DataFrame, target: str, names: DataFrame, dictionary: str) -> DataFrame:
    """Defects that would multiply or misdirect lookups, one row per (defect, value).

    two_owners: an alias with several distinct targets; not_normalized: an
    alias that differs from its stripped upper-case form; unknown_target: a
    target outside the vocabulary; no_self_alias: a canonical name that is
    not an alias of itself; repeated_pair: an identical pair stored twice.
    """
    vocab = names.where(F.col("vocabulary") == dictionary).select(F.col("name")).distinct()
    pairs = aliases.select("alias", F.col(target).alias("target"))
    two_owners = (
        pairs.groupBy("alias").agg(F.countDistinct("target").alias("n")).where(F.col("n") > 1)
        .select(F.lit("two_owners").alias("defect"), F.col("alias").alias("value"))
    )
    normalized = F.upper(F.expr(f"coalesce({strip_sql(ident('alias'))}, '')"))
    not_normalized = pairs.where(F.col("alias") != normalized).select(
        F.lit("not_normalized").alias("defect"), F.col("alias").alias("value")
    )
    unknown = pairs.select("target").distinct().join(vocab, F.col("target") == F.col("name"), "left_anti").select(
        F.lit("unknown_target").alias("defect"), F.col("target").alias("value")
    )
    self_pairs = pairs.where(F.col("alias") == F.col("target")).select(F.col("alias").alias("name"))
    no_self = vocab.join(self_pairs, "name", "left_anti").select(
        F.lit("no_self_alias").alias("defect"), F.col("name").alias("value")
    )
    repeated = (
        pairs.groupBy("alias", "target").count().where(F.col("count") > 1)
        .select(F.lit("repeated_pair").alias("defect"), F.col("alias").alias("value"))
    )
    return (
        two_owners.unionByName(not_normalized)
        .unionByName(unknown)
        .unionByName(no_self)
        .unionByName(repeated)
        .distinct()
        .select(F.lit(dictionary).alias("dictionary"), "defect", "value")
    )
