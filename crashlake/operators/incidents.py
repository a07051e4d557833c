"""Crashes seen together: chains on a road, places known from neighbours, shared circumstances.

All start from the current report of each crash.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlake.operators.analysis import current_reports
from crashlake.operators.ordered import in_order, with_last
from crashlake.operators.reports import DEFAULT_BOX
from crashlake.session import stored

CIRCUMSTANCES = (
    "weather_1",
    "road_condition_1",
    "roadway_surface_code",
    "lighting_description",
    "collision_type_description",
    "motor_vehicle_involved_with_description",
    "primary_collision_factor_code",
    "pedestrian_action_code",
    "traffic_control_device_code",
    "hit_run",
)


def secondary_crashes(crashes: DataFrame, minutes: int = 120) -> DataFrame:
    """Every crash with the first one of its chain: crashes on one road, each soon after the one before it.

    Crashes without a date, time, county or road are left out.
    """
    facts = ("crash_date", "crash_time", "county_code", "primary_road")
    known = current_reports(crashes, *facts).dropna(subset=list(facts))
    hour, minute, second = (F.substring("crash_time", at, 2).cast("long") for at in (1, 4, 7))
    moment = F.unix_date("crash_date").cast("long") * 86400 + hour * 3600 + minute * 60 + second
    road = known.select("collision_id", "county_code", F.upper("primary_road").alias("road"), moment.alias("moment"))

    rows = with_last(in_order(road, "county_code", "road", "moment", "collision_id"), "last", F.struct("county_code", "road", "moment"))
    gap = F.col("moment") - F.col("last.moment")
    same_road = (F.col("last.county_code") == F.col("county_code")) & (F.col("last.road") == F.col("road"))
    rows = rows.withColumn("gap", F.when(same_road & (gap <= minutes * 60), gap))
    chained = with_last(rows, "first", F.when(F.col("gap").isNull(), F.struct("collision_id", "_place")), current=True)
    return chained.select(
        "collision_id",
        F.col("first.collision_id").alias("first_collision_id"),
        (F.col("_place") - F.col("first._place") + 1).alias("position"),
        F.col("gap").alias("seconds_after_previous"),
    )


def _medians(rows: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Exact median of each column and the number of rows, by key.

    Equal values are counted first and then walked in order, so a key with
    many rows is never held in memory.
    """
    axes = F.array(*(F.struct(F.lit(c).alias("axis"), F.col(c).alias("value")) for c in columns))
    counts = rows.select(*keys, F.inline(axes)).groupBy(*keys, "axis", "value").agg(F.count("*").alias("n"))
    group = Window.partitionBy(*keys, "axis")
    upto = F.sum("n").over(group.orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    walked = counts.select("*", upto.alias("upto"), F.sum("n").over(group).alias("total"))

    def at(axis: str, rank: str):
        holds = (F.col("axis") == axis) & F.expr(f"upto - n < {rank} AND {rank} <= upto")
        return F.max(F.when(holds, F.col("value")))

    middle = [((at(c, "(total + 1) div 2") + at(c, "total div 2 + 1")) / 2).alias(c) for c in columns]
    return walked.groupBy(*keys).agg(*middle, F.max("total").alias("rows"))


def locate_crashes(crashes: DataFrame, box: tuple[float, float, float, float] = DEFAULT_BOX) -> DataFrame:
    """A position for every crash: its own, or the median of the located crashes at its intersection.

    A longitude without its minus sign is mended. ``source`` tells where the
    position comes from, and ``donors`` how many crashes gave it.
    """
    lat_min, lat_max, lon_min, lon_max = box
    lat, lon = F.col("latitude"), F.col("longitude")
    in_lat = lat.between(lat_min, lat_max)
    source = F.when(in_lat & lon.between(lon_min, lon_max), "stated").when(in_lat & (lon > 0) & (-lon).between(lon_min, lon_max), "flipped")
    city, road, other = (F.upper(c) for c in ("city_name", "primary_road", "secondary_road"))
    crossing = F.when(
        city.isNotNull() & road.isNotNull() & other.isNotNull(),
        F.struct(city.alias("city"), F.least(road, other).alias("road"), F.greatest(road, other).alias("other")),
    )
    current = current_reports(crashes, "latitude", "longitude", "city_name", "primary_road", "secondary_road")
    placed = current.select("collision_id", "latitude", lon.alias("longitude"), source.alias("source"), crossing.alias("crossing"))
    placed = stored(placed.withColumn("longitude", F.when(F.col("source") == "flipped", -lon).otherwise(lon)), "placed-crashes")

    donors = placed.where("source IS NOT NULL AND crossing IS NOT NULL").select("crossing", "latitude", "longitude")
    medians = _medians(donors, ["crossing"], ["latitude", "longitude"])
    # Only crashes that an intersection can help are joined: those without one would all share the key NULL.
    seeking = placed.where("source IS NULL AND crossing IS NOT NULL").select("collision_id", "crossing")
    helped = seeking.join(medians, "crossing", "left").select(
        "collision_id",
        "latitude",
        "longitude",
        F.when(F.col("rows").isNull(), "none").otherwise("intersection").alias("source"),
        F.coalesce("rows", F.lit(0)).alias("donors"),
    )
    settled = placed.where("source IS NOT NULL OR crossing IS NULL")
    own = [F.when(F.col("source").isNotNull(), F.col(c)).alias(c) for c in ("latitude", "longitude")]
    return settled.select(
        "collision_id", *own, F.coalesce("source", F.lit("none")).alias("source"), F.lit(0).cast("long").alias("donors")
    ).union(helped)


def factor_combinations(crashes: DataFrame, n: int = 50, columns: tuple[str, ...] = CIRCUMSTANCES) -> DataFrame:
    """Every set of circumstances that at least one in ``n`` crashes share, and how deadly such crashes are.

    A set can't be common if one of its values is rare. Rare values are
    therefore blanked first, which leaves few different crashes, and only
    those are taken apart into their sets.
    """
    sums = [F.sum("crashes").alias("crashes"), F.sum("fatal_crashes").alias("fatal_crashes")]
    current = current_reports(crashes, "number_killed", *columns)
    counted = current.groupBy(*columns).agg(
        F.count("*").alias("crashes"), F.count_if(F.col("number_killed") > 0).alias("fatal_crashes")
    )
    profiles = stored(counted, "circumstances")
    total, fatal = (x or 0 for x in profiles.agg(*sums).first())

    values = F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in columns))
    singles = profiles.select(F.inline(values), "crashes").where("value IS NOT NULL").groupBy("name", "value").agg(F.sum("crashes").alias("crashes"))
    common = {c: [] for c in columns}
    for row in singles.where(F.col("crashes") * n >= total).collect():  # n values of a column at most
        common[row["name"]].append(row["value"])
    blanked = [F.when(F.col(c).isin(common[c]), F.col(c)).alias(c) for c in columns]
    few = profiles.select(*blanked, "crashes", "fatal_crashes").groupBy(*columns).agg(*sums)

    # Each set of a crash's circumstances is a number whose bits choose among the columns that hold a value.
    held = reduce(lambda a, b: a + b, (F.when(F.col(c).isNotNull(), 1 << i).otherwise(0) for i, c in enumerate(columns)))
    choices = F.filter(F.sequence(F.lit(1), F.lit((1 << len(columns)) - 1)), lambda choice: choice.bitwiseAND(F.col("held")) == choice)
    sets = few.withColumn("held", held).withColumn("choice", F.explode(choices))
    chosen = [F.when(F.col("choice").bitwiseAND(1 << i) != 0, F.col(c)).alias(c) for i, c in enumerate(columns)]
    found = sets.select(*chosen, "crashes", "fatal_crashes").groupBy(*columns).agg(*sums).where(F.col("crashes") * n >= total)
    ratio = (F.col("fatal_crashes") / F.col("crashes")) / F.lit(fatal / total) if fatal else F.lit(None).cast("double")
    return found.withColumn("fatal_ratio", ratio)
