"""Key and reference checks over the typed tables.

Every check is written to stay balanced when one key holds a large share of
the rows (the source has a catch-all collision id): child rows are reduced
to distinct keys with counts before any join, so a hot key becomes one row,
and NULL keys, which can never match, are set aside before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.contract import METADATA_NOT_NULL, METADATA_RECORD_TYPES, SOURCE_TABLES
from crashlake.functions.cells import WHITESPACE
from crashlake.operators.rejects import file_year
from crashlake.session import ship_library, stored


#: Ids that one task holds at most, about.
TASK_IDS = 500_000


def duplicate_keys(df: DataFrame, table_name: str, key: Sequence[str]) -> DataFrame:
    """Keys held by more than one row, with the distinct files involved.

    Identical rows count too: nothing is deduplicated.
    """
    key_value = (
        F.col(key[0]).cast("string")
        if len(key) == 1
        else F.concat_ws("/", *[F.col(k).cast("string") for k in key])
    )
    return (
        df.where(F.col(key[0]).isNotNull())
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("rows"), F.array_sort(F.collect_set("source_file")).alias("files"))
        .where(F.col("rows") > 1)
        .select(F.lit(table_name).alias("table_name"), key_value.alias("key_value"), "rows", "files")
    )


def key_collisions(accepted: DataFrame, loaded_up_to: int) -> DataFrame:
    """Incoming crash records (file year Y+1) whose key is already loaded (years <= Y).

    ``loaded_file`` is the smallest file holding the key among loaded rows;
    ``loaded_min``/``loaded_max`` span that file's accepted keys.
    """
    # Read three times: as incoming rows, and for the holders and spans of the keys.
    rows = stored(accepted.select("file_id", "source_file", "record_no", "collision_id", file_year(F.col("source_file")).alias("_year")), "keys")
    loaded = rows.where(F.col("_year") <= loaded_up_to)
    incoming = rows.where(F.col("_year") == loaded_up_to + 1)
    holders = loaded.groupBy("collision_id").agg(F.min("source_file").alias("loaded_file"))
    spans = loaded.groupBy("source_file").agg(
        F.min("collision_id").alias("loaded_min"), F.max("collision_id").alias("loaded_max")
    )
    hits = incoming.join(holders.hint("merge"), "collision_id", "inner")
    return hits.join(spans.withColumnRenamed("source_file", "loaded_file"), "loaded_file", "left").select(
        "file_id", "record_no", "collision_id", "loaded_file", "loaded_min", "loaded_max"
    )


def _parent_keys(parents: DataFrame) -> DataFrame:
    return parents.where(F.col("collision_id").isNotNull()).select("collision_id").distinct()


def orphan_counts(parents: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """Per child table, rows whose non-NULL collision_id is in no parent; zeros included."""
    spark = parents.sparkSession
    found = None
    for name, df in children.items():
        part = df.select("collision_id", F.lit(name).alias("table_name"))
        found = part if found is None else found.unionByName(part)
    # A common id is counted in parts first, so that no task gets all of its rows.
    placed = stored(found.where(F.col("collision_id").isNotNull()).withColumn("_part", F.spark_partition_id()), "child-ids")
    parents = stored(parents.select("collision_id").where(F.col("collision_id").isNotNull()), "parent-ids")
    # Partitions of a given number aren't merged. Spark merges others by their
    # bytes, which are few for very many ids, and a task would hold them all.
    # The session's own number needn't fit the data.
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-(placed.count() + parents.count()) // TASK_IDS))
    parts = placed.repartition(n, "collision_id", "_part").groupBy("collision_id", "_part", "table_name").agg(F.count("*").alias("n"))
    keys = parents.repartition(n, "collision_id").distinct()
    # Spark would move an anti join to before the counts, where it sorts every row.
    met = parts.repartition(n, "collision_id").join(keys.withColumn("found", F.lit(True)).hint("merge"), "collision_id", "left")
    counts = met.where("found IS NULL").groupBy("table_name").agg(F.sum("n").alias("orphan_rows"))
    names = spark.createDataFrame([(n,) for n in children], "table_name string")
    return names.join(counts, "table_name", "left").select(
        "table_name", F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows")
    )


def orphan_rows(parents: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL collision_id names no parent, with their lineage."""
    parents = stored(_parent_keys(parents), "parent-keys")
    out = None
    for name, df in children.items():
        # Read twice: once for its ids, once for its rows.
        keyed = stored(df.where(F.col("collision_id").isNotNull()).select("file_id", "record_no", "collision_id"), "child-keys")
        orphan_ids = keyed.select("collision_id").distinct().join(parents.hint("merge"), "collision_id", "left_anti")
        part = keyed.join(orphan_ids, "collision_id", "left_semi").select(
            F.lit(name).alias("table_name"), "file_id", "record_no", "collision_id"
        )
        out = part if out is None else out.unionByName(part)
    return out


def digit_ids(ids: Sequence[str]) -> list[str]:
    """The distinct entries that are all ASCII digits, in first-seen order."""
    seen: list[str] = []
    for i in ids:
        if i and all("0" <= ch <= "9" for ch in i) and i not in seen:
            seen.append(i)
    return seen


def csv_field(c: F.Column) -> F.Column:
    """A cell as written in a CSV record: quoted when it holds a comma, quote or line break."""
    needs = c.rlike('[,"\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.regexp_replace(c, '"', '""'), F.lit('"'))).otherwise(c)


def record_text(cells: DataFrame, cell_names: Sequence[str]) -> F.Column:
    """The raw record: its fields joined with commas, then any overflow text.

    A NULL cell among the record's fields is an empty field, so that those
    after it keep their places.
    """
    fields = F.array(*[F.coalesce(F.col(c), F.lit("")) for c in cell_names])
    present = F.slice(fields, 1, F.least(F.col("field_count"), F.lit(len(cell_names))).cast("int"))
    body = F.array_join(F.transform(present, csv_field), ",")
    if "overflow_cells" in cells.columns:
        return F.when(F.col("overflow_cells").isNotNull(), F.concat(body, F.lit(","), F.col("overflow_cells"))).otherwise(body)
    return body


def linked_subset(kinds: dict[str, tuple[DataFrame, Sequence[str]]], ids: Sequence[str]) -> DataFrame:
    """Raw records of every kind whose stripped collision_id is one of ``ids``, any year.

    Ragged records are kept. ``ids`` is a short parameter list, so it is
    broadcast; entries that are not all digits are skipped.
    """
    wanted = digit_ids(ids)
    out = None
    for name, (cells, cell_names) in kinds.items():
        spark = cells.sparkSession
        id_df = F.broadcast(spark.createDataFrame([(i,) for i in wanted], "collision_key string"))
        keyed = cells.withColumn("collision_key", F.btrim(F.col("collision_id"), F.lit(WHITESPACE)))
        part = keyed.join(id_df, "collision_key", "left_semi").select(
            F.lit(name).alias("table_name"),
            "file_id",
            "source_file",
            "record_no",
            F.col("collision_id"),
            record_text(keyed, cell_names).alias("record_text"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def write_linked_subset(subset: DataFrame, dest: str) -> None:
    """Write each kind's records as CSV files, one folder per kind and file year.

    Every file starts with the kind's header row. A large year becomes several
    files, written in parallel.
    """
    ship_library(subset.sparkSession)
    headers = {t.name: ",".join(t.headers) for t in SOURCE_TABLES}

    def with_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = []
            for table, year, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (table, year) != last:
                    last = table, year
                    rows.append((table, year, headers[table]))
                rows.append((table, year, text))
            columns = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, batch.schema, strict=True)], schema=batch.schema)

    ordered = subset.withColumn("year", file_year(F.col("source_file"))).repartitionByRange("table_name", "year", "source_file", "record_no")
    rows = ordered.sortWithinPartitions("table_name", "year", "source_file", "record_no").select("table_name", "year", "record_text")
    rows.mapInArrow(with_headers, rows.schema).write.partitionBy("table_name", "year").mode("errorifexists").text(dest)


def constraint_violations(tables: dict[str, DataFrame], metadata: DataFrame) -> DataFrame:
    """One row per declared rule with the number of rows that break it (zeros included).

    The rules of a table are counted together, so that it is built once for all of them.
    """

    def broken(table: str, df: DataFrame, not_null: Sequence[str], **checks: F.Column) -> DataFrame:
        rules = {f"not_null:{c}": F.col(c).isNull() for c in not_null} | {f"check:{c}": ~ok for c, ok in checks.items()}
        counts = df.agg(*(F.count_if(bad).alias(rule) for rule, bad in rules.items()))
        rows = F.array(*(F.struct(F.lit(rule).alias("rule"), F.col(f"`{rule}`").alias("violations")) for rule in rules))
        return counts.select(F.lit(table).alias("table_name"), F.inline(rows))

    vehicles = tables["vehicles"]
    repeated = (
        vehicles.where(F.col("party_id").isNotNull() & F.col("vehicle_number").isNotNull())
        .groupBy("party_id", "vehicle_number")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))
    )
    parts = [
        broken("crashes", tables["crashes"], ["collision_id"]),
        broken("parties", tables["parties"], ["party_id"]),
        broken("injured_witness_passengers", tables["injured_witness_passengers"], ["injured_witness_passenger_id"]),
        broken("vehicles", vehicles, ["party_id", "vehicle_number"]),
        repeated.select(
            F.lit("vehicles").alias("table_name"), F.lit("unique:party_id,vehicle_number").alias("rule"), "violations"
        ),
        broken("metadata", metadata, METADATA_NOT_NULL, record_type=F.col("record_type").isin(*METADATA_RECORD_TYPES)),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("table_name", "rule", F.col("violations").cast("bigint").alias("violations"))


def snapshot_diff(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Rows present in only one build, one row per surplus copy (multiset difference)."""
    cols = actual.columns
    both = actual.withColumn("_n", F.lit(1)).union(expected.select(*cols, F.lit(-1).alias("_n")))
    # One count for both sides, so that each build is made once.
    surplus = both.groupBy(*cols).agg(F.sum("_n").alias("_n")).where("_n != 0")
    side = F.when(F.col("_n") > 0, "actual_only").otherwise("expected_only").alias("side")
    return surplus.select(side, *cols, F.explode(F.sequence(F.lit(1).cast("long"), F.abs("_n"))).alias("_copy")).drop("_copy")
