"""Documented queries and quality reports over the typed tables.

Joins go along the declared keys. Rows whose join key is NULL can never
match, so a further key deals them out over all tasks; that keeps witnesses
(no party number) or parties without a collision id from piling into one. Counts are pre-aggregated to one row per key
before joining, so the catch-all collision id costs one row, not a tenth of
the table.

Spark judges a table by its compressed size and would broadcast a few columns
of a large one. Joins with a side that grows with the records therefore ask
for a sort-merge join.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlake.functions.cells import time_case
from crashlake.session import stored


def _null_safe_left_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on ``keys`` in which left rows with a NULL key don't meet in one task.

    Such rows match nothing. They get a further join key from their own
    content, which deals them out over all tasks.
    """

    def some_null() -> F.Column:
        return reduce(operator.or_, (F.col(k).isNull() for k in keys))

    spread = F.when(some_null(), F.pmod(F.xxhash64(*left.columns), F.lit(100_003)) + 1).otherwise(0)
    other = right.withColumn("_spread", F.when(some_null(), -1).otherwise(0).cast("long"))
    met = left.withColumn("_spread", spread).join(other.hint("merge"), [*keys, "_spread"], "left")
    return met.drop("_spread").select(*left.columns, *(c for c in right.columns if c not in keys))


def crash_vehicle_detail(parties: DataFrame, crashes: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Parties with their crash and vehicles; parties without either are kept."""
    crash_side = crashes.select("collision_id", "crash_date", "crash_time")
    vehicle_side = vehicles.select("party_id", "vehicle_number", "make", "color")
    base = parties.select("party_id", "collision_id", "party_number")
    with_crash = _null_safe_left_join(base, crash_side, ["collision_id"])
    with_vehicles = _null_safe_left_join(with_crash, vehicle_side, ["party_id"])
    return with_vehicles.select(
        "party_id", "collision_id", "party_number", "crash_date", "crash_time", "vehicle_number", "make", "color"
    )


#: Parties of one key from which on its people are dealt out, and the most shares they are dealt to.
SHARED_FROM = 1000
MOST_SHARES = 64


def person_party_link(people: DataFrame, parties: DataFrame) -> DataFrame:
    """Each person with every party sharing their (collision_id, party_number).

    ``match_count`` counts the matching parties, 0 when none; it exposes a
    person counted against several parties. The people of a key with very many
    parties, such as the catch-all collision id, are dealt out in shares, each
    of which meets all of the key's parties in a task of its own.
    """
    keys = ["collision_id", "party_number"]
    keyed = F.col("collision_id").isNotNull() & F.col("party_number").isNotNull()
    party_side = stored(parties.where(keyed).select(*keys, "party_id"), "party-keys")
    shares = F.least(F.lit(MOST_SHARES), 1 + F.floor(F.col("match_count") / SHARED_FROM)).cast("int")
    fanout = party_side.groupBy(*keys).agg(F.count(F.lit(1)).alias("match_count")).withColumn("shares", shares)
    # Keys with very many parties: one for each SHARED_FROM parties at most.
    common = F.broadcast(fanout.where("shares > 1").select(*keys, "shares"))
    persons = people.select("file_id", "record_no", "injured_witness_passenger_id", *keys).join(common, keys, "left")
    parts = F.when(keyed, F.coalesce("shares", F.lit(1))).otherwise(100_003)
    persons = persons.withColumn("share", F.pmod(F.xxhash64("file_id", "record_no"), parts)).drop("shares")
    dealt = party_side.join(fanout.hint("merge"), keys).withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
    counted = persons.join(dealt.hint("merge"), [*keys, "share"], "left")
    return counted.select(
        "injured_witness_passenger_id",
        "collision_id",
        "party_number",
        "party_id",
        F.coalesce("match_count", F.lit(0)).cast("bigint").alias("match_count"),
    )


def link_fanout(parties: DataFrame) -> DataFrame:
    """(collision_id, party_number) pairs held by two or more party rows."""
    keys = ["collision_id", "party_number"]
    keyed = parties.where(F.col("collision_id").isNotNull() & F.col("party_number").isNotNull())
    shared = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("parties")).where(F.col("parties") > 1)
    ids = keyed.join(shared.select(*keys).hint("merge"), keys, "left_semi").groupBy(*keys).agg(
        F.array_sort(F.collect_list("party_id")).alias("party_ids")
    )
    return shared.join(ids.hint("merge"), keys).select(*keys, "parties", "party_ids")


def childless_crashes(crashes: DataFrame, parties: DataFrame) -> DataFrame:
    """Crashes (distinct ids, smallest date) that no party row carries."""
    crash_ids = crashes.where(F.col("collision_id").isNotNull()).groupBy("collision_id").agg(
        F.min("crash_date").alias("crash_date")
    )
    party_ids = parties.where(F.col("collision_id").isNotNull()).select("collision_id").distinct()
    return crash_ids.join(party_ids.hint("merge"), "collision_id", "left_anti")


def vehicles_per_party(parties: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Parties by number of vehicles, and how many of them have a numbering gap."""
    per_party = vehicles.groupBy("party_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("vehicle_number").alias("top")
    )
    joined = _null_safe_left_join(parties.select("party_id"), per_party, ["party_id"])
    return (
        joined.select(F.coalesce("n", F.lit(0)).alias("vehicles"), F.coalesce("top", F.lit(0)).alias("top"))
        .groupBy("vehicles")
        .agg(F.count(F.lit(1)).alias("parties"), F.count_if(F.col("top") > F.col("vehicles")).alias("gapped"))
        .select(F.col("vehicles").cast("bigint"), F.col("parties").cast("bigint"), F.col("gapped").cast("bigint"))
    )


def with_time_case(crashes: DataFrame) -> DataFrame:
    return crashes.withColumn("time_case", time_case("crash_time_description", "crash_time_merged", "crash_time"))


def time_resolution_summary(crashes: DataFrame) -> DataFrame:
    """Crashes per crash year and resolution case, plus all-year rows (year NULL)."""
    cased = with_time_case(crashes).select(F.year("crash_date").alias("year"), "time_case")
    counted = cased.groupBy("year", "time_case").agg(F.count("*").alias("crashes"))
    # Each count serves its year and the total, so that the crashes are read once.
    scopes = F.array(F.struct(F.col("year").alias("year"), F.lit(False).alias("total")), F.struct(F.lit(None).cast("int").alias("year"), F.lit(True).alias("total")))
    scoped = counted.select("time_case", "crashes", F.inline(scopes)).where("total OR year IS NOT NULL")
    return scoped.groupBy("year", "time_case").agg(F.sum("crashes").alias("crashes"))


def time_disagreements(crashes: DataFrame) -> DataFrame:
    """Crashes whose resolved time differs from the merged datetime's time, with the cause."""
    t, m = F.col("crash_time"), F.col("crash_time_merged")
    differs = (t.isNotNull() & m.isNotNull() & (t != m)) | (t.isNull() != m.isNull())
    return with_time_case(crashes).where(differs).select(
        "file_id", "record_no", "collision_id", "crash_time", "crash_time_merged", "crash_time_description",
        F.col("time_case").alias("label"),
    )


def crash_years(crashes: DataFrame) -> DataFrame:
    """One row per collision id with its crash year (of the smallest crash date)."""
    return crashes.where(F.col("collision_id").isNotNull()).groupBy("collision_id").agg(
        F.year(F.min("crash_date")).alias("crash_year")
    )


def vehicles_with_year(vehicles: DataFrame, crashes: DataFrame) -> DataFrame:
    return _null_safe_left_join(vehicles, crash_years(crashes), ["collision_id"])


def _stacked_spellings(vehicles_year: DataFrame) -> DataFrame:
    """One row per vehicle and field (make, color) with its raw and canonical value."""
    return vehicles_year.select(
        F.col("crash_year").alias("year"),
        F.inline(
            F.array(
                F.struct(F.lit("make").alias("field"), F.col("make_raw").alias("raw"), F.col("make").alias("canonical")),
                F.struct(F.lit("color").alias("field"), F.col("color_raw").alias("raw"), F.col("color").alias("canonical")),
            )
        ),
    )


def _per_year_and_overall(stacked: DataFrame, *aggs: F.Column) -> DataFrame:
    """Aggregate per (field, year) and per field over all years in one pass.

    The all-years rows get scope 'all' and year NULL; per-year rows get
    scope 'year' (their year is NULL when the crash is unknown).
    """
    out = stacked.rollup("field", "year").agg(*aggs, F.grouping("year").alias("_all"), F.grouping("field").alias("_none"))
    return out.where(F.col("_none") == 0).withColumn(
        "scope", F.when(F.col("_all") == 1, F.lit("all")).otherwise(F.lit("year"))
    )


def dictionary_coverage(vehicles_year: DataFrame) -> DataFrame:
    """Mapped share of makes and colours, per crash year and overall."""
    out = _per_year_and_overall(
        _stacked_spellings(vehicles_year),
        F.count(F.lit(1)).alias("rows"),
        F.count("raw").alias("non_empty"),
        F.count("canonical").alias("mapped"),
        F.countDistinct("raw").alias("distinct_raw"),
    )
    return out.select(
        "field",
        "scope",
        F.col("year").cast("int"),
        F.col("rows").cast("bigint"),
        F.col("non_empty").cast("bigint"),
        F.col("mapped").cast("bigint"),
        (F.col("mapped") / F.col("rows")).alias("share_all"),
        F.when(F.col("non_empty") > 0, F.col("mapped") / F.col("non_empty")).alias("share_non_empty"),
        F.col("distinct_raw").cast("bigint"),
    )


def approx_distinct_spellings(vehicles_year: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct raw make and colour spellings per crash year and overall."""
    out = _per_year_and_overall(
        _stacked_spellings(vehicles_year), F.approx_count_distinct("raw", rsd).alias("estimate")
    )
    return out.select("field", "scope", F.col("year").cast("int"), F.col("estimate").cast("bigint"))


def top_spellings(vehicles: DataFrame, k: int) -> DataFrame:
    """The k commonest raw make spellings with share and cumulative share."""
    counted = vehicles.where(F.col("make_raw").isNotNull()).groupBy("make_raw").agg(
        F.count(F.lit(1)).alias("vehicles"), F.first("make", ignorenulls=True).alias("make")
    )
    total = counted.agg(F.sum("vehicles")).scalar()
    top = counted.orderBy(F.col("vehicles").desc(), F.col("make_raw").asc()).limit(k)
    # The window spans only the k kept rows.
    w = Window.orderBy(F.col("vehicles").desc(), F.col("make_raw").asc())
    ranked = top.withColumn("rank", F.row_number().over(w)).withColumn("share", F.col("vehicles") / total)
    return ranked.select(
        F.col("rank").cast("int"),
        "make_raw",
        "make",
        F.col("vehicles").cast("bigint"),
        "share",
        F.sum("share").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cumulative_share"),
    )


def alias_evidence(vehicles: DataFrame, k: int) -> DataFrame:
    """Per raw make, its k commonest models, commonest vehicle type and whether it maps."""
    base = vehicles.where(F.col("make_raw").isNotNull() & F.col("model").isNotNull())
    models = base.groupBy("make_raw", "model").agg(
        F.count(F.lit(1)).alias("vehicles")
    )
    w = Window.partitionBy("make_raw").orderBy(F.col("vehicles").desc(), F.col("model").asc())
    top_models = models.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    types = base.where(F.col("type_description").isNotNull()).groupBy("make_raw", "type_description").agg(
        F.count(F.lit(1)).alias("n")
    )
    wt = Window.partitionBy("make_raw").orderBy(F.col("n").desc(), F.col("type_description").asc())
    top_type = types.withColumn("r", F.row_number().over(wt)).where(F.col("r") == 1).select(
        "make_raw", F.col("type_description").alias("top_type")
    )
    mapped = base.groupBy("make_raw").agg(F.max(F.col("make").isNotNull()).alias("mapped"))
    return (
        top_models.join(top_type, "make_raw", "left")
        .join(mapped, "make_raw", "left")
        .select("make_raw", F.col("rank").cast("int"), "model", F.col("vehicles").cast("bigint"), "top_type", "mapped")
    )


def two_tone_pairs(vehicles: DataFrame) -> DataFrame:
    """Each unordered colour pair with the count of each order."""
    both = vehicles.where(F.col("color").isNotNull() & F.col("color_secondary").isNotNull()).select(
        F.least("color", "color_secondary").alias("first"),
        F.greatest("color", "color_secondary").alias("second"),
        (F.col("color") == F.least("color", "color_secondary")).alias("_in_order"),
    )
    return both.groupBy("first", "second").agg(
        F.count_if("_in_order").cast("bigint").alias("first_then_second"),
        F.count_if(~F.col("_in_order")).cast("bigint").alias("second_then_first"),
    )


DEFAULT_BOX = (32.5, 42.0, -124.5, -114.0)


def coordinate_quality(crashes: DataFrame, box: tuple[float, float, float, float] = DEFAULT_BOX) -> DataFrame:
    """Missing, sign-flipped and out-of-box coordinates per crash year; the box is inclusive."""
    lat_min, lat_max, lon_min, lon_max = box
    lat, lon = F.col("latitude"), F.col("longitude")

    def inside(la: F.Column, lo: F.Column) -> F.Column:
        return la.between(lat_min, lat_max) & lo.between(lon_min, lon_max)

    present = lat.isNotNull() & lon.isNotNull()
    flipped = present & (lon > 0) & inside(lat, -lon)
    outside = present & ~inside(lat, lon) & ~flipped
    return (
        crashes.groupBy(F.year("crash_date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("crashes"),
            F.count_if(~present).alias("missing"),
            F.count_if(flipped).alias("sign_flipped"),
            F.count_if(outside).alias("outside"),
        )
        .select(
            F.col("year").cast("int"), *[F.col(c).cast("bigint") for c in ("crashes", "missing", "sign_flipped", "outside")]
        )
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, NULL rate, distinct values, constancy and text length range.

    Values are stacked into (column, value) pairs and counted once per
    distinct pair, so the profile of every column costs one aggregation
    instead of one distinct count per column.
    """
    cols = df.columns
    stacked = df.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
        )
    )
    pairs = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    prof = pairs.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.min(F.length("value")).alias("min_length"),
        F.max(F.length("value")).alias("max_length"),
    )
    return prof.select(
        "column_name",
        F.col("rows").cast("bigint"),
        F.col("nulls").cast("bigint"),
        (F.col("nulls") / F.col("rows")).alias("null_rate"),
        F.col("distinct_values").cast("bigint"),
        (F.col("distinct_values") <= 1).alias("is_constant"),
        F.col("min_length").cast("int"),
        F.col("max_length").cast("int"),
    )


CODE_PAIRS = [
    ("collision_type_code", "collision_type_description"),
    ("lighting_code", "lighting_description"),
    ("primary_collision_factor_code", "primary_collision_factor_violation"),
    ("pedestrian_action_code", "pedestrian_action_description"),
]


def code_description_conflicts(df: DataFrame, pairs: Sequence[tuple[str, str]] = CODE_PAIRS) -> DataFrame:
    """Codes seen with more than one description, with each description's count."""
    stacked = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(code).alias("code_column"), F.col(code).alias("code"), F.col(desc).alias("description"))
                    for code, desc in pairs
                ]
            )
        )
    ).where(F.col("code").isNotNull() & F.col("description").isNotNull())
    counted = stacked.groupBy("code_column", "code", "description").agg(F.count(F.lit(1)).alias("n"))
    grouped = counted.groupBy("code_column", "code").agg(
        F.array_sort(F.collect_list(F.struct("description", "n"))).alias("_d")
    )
    return grouped.where(F.size("_d") > 1).select(
        "code_column",
        "code",
        F.transform("_d", lambda s: s["description"]).alias("descriptions"),
        F.transform("_d", lambda s: s["n"].cast("bigint")).alias("counts"),
    )


AGE_QUANTILES = (0.25, 0.5, 0.75, 0.99)


def approx_age_quantiles(parties: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 99th percentile of stated age per party type."""
    qs = list(AGE_QUANTILES)
    per_type = parties.where(F.col("stated_age").isNotNull()).groupBy("party_type").agg(
        F.percentile_approx("stated_age", qs, accuracy).alias("ages")
    )
    return per_type.select(
        "party_type",
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("ages").alias("age"))),
    ).select("party_type", F.col("q").cast("double"), F.col("age").cast("bigint"))
