"""Table-scale data-quality checks.

Each check returns one row per violation with the columns
``table_name, rule, column_name, row_key`` (all text); no rows means the
input passes.  The rules come from ``farebox.sources.schemas``.  A check
of single rows reads each table once: per row it builds the list of failing columns and
explodes it, so adding a rule adds no scan.  Checks of keys and references
read a table once for each of them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.joins import dealt_by, join_small
from farebox.functions.text import clean, feed_id, feed_id_valid, present
from farebox.sources.schemas import (
    DOMAINS,
    FOREIGN_KEYS,
    LENGTH_LIMITS,
    REQUIRED,
    UNIQUE_KEYS,
    row_key_columns,
)

VIOLATION_COLUMNS = ["table_name", "rule", "column_name", "row_key"]
STORED_TABLES = ["riders", "travel_modes", "transit_routes", "transit_stations", "route_stops", "trips"]


def row_key(table: str) -> Column:
    """Text identifying a row: 'batch_id:line_no' for the feed,
    'route_id:station_id' for route stops, else the first column."""
    return F.concat_ws(":", *[F.col(c).cast("string") for c in row_key_columns(table)])


def flag_rows(df: DataFrame, table: str, rule: str, checks: Sequence[tuple[str, Column]]) -> DataFrame:
    """One violation row per (row, column) whose condition is true, from a
    single pass over ``df``."""
    if not checks:
        return empty_violations(df.sparkSession)
    failing = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    flagged = df.select(row_key(table).alias("row_key"), F.explode(failing).alias("column_name"))
    return flagged.select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "column_name", "row_key"
    )


def empty_violations(spark) -> DataFrame:
    return spark.createDataFrame([], "table_name string, rule string, column_name string, row_key string")


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def length_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Stored text values longer than their column limit, in characters,
    without trimming.  NULL passes, a value at the limit passes."""
    parts = []
    for table in ["riders", "travel_modes", "transit_routes", "transit_stations", "trips"]:
        checks = [(c, F.length(F.col(c)) > n) for c, n in LENGTH_LIMITS[table].items()]
        parts.append(flag_rows(tables[table], table, "length", checks))
    return _union(parts)


def not_null_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Missing values in required columns.  In the feed a value that is
    NULL, empty or spaces only is missing; feed columns with a default are
    not required."""
    parts = []
    for table in STORED_TABLES + ["trip_feed"]:
        if table == "trip_feed":
            checks = [(c, ~present(F.col(c))) for c in REQUIRED[table]]
        else:
            checks = [(c, F.col(c).isNull()) for c in REQUIRED[table]]
        parts.append(flag_rows(tables[table], table, "not_null", checks))
    return _union(parts)


def domain_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Status values outside their allowed list, matched exactly.  Stored
    values are compared as stored, feed values after trimming; NULL and an
    omitted feed value pass."""
    parts = []
    for table, columns in DOMAINS.items():
        checks = []
        for c, allowed in columns.items():
            value = clean(F.col(c)) if table == "trip_feed" else F.col(c)
            checks.append((c, value.isNotNull() & ~value.isin(allowed)))
        parts.append(flag_rows(tables[table], table, "domain", checks))
    return _union(parts)


def _duplicates(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Violation rows for every row whose (non-NULL) key value is shared.
    Keys are counted with a partial aggregate first, so a hot key value
    travels as one row per task; only duplicated keys are joined back."""
    not_null = F.col(key[0]).isNotNull()
    for k in key[1:]:
        not_null = not_null & F.col(k).isNotNull()
    keyed = df.where(not_null)
    dup_keys = keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
    if list(key) == row_key_columns(table):
        rows = dup_keys  # the key is the row key: every copy reports the same row
    else:
        rows = keyed.join(dup_keys, list(key), "left_semi")
    return rows.select(
        F.lit(table).alias("table_name"),
        F.lit("unique").alias("rule"),
        F.lit(",".join(key)).alias("column_name"),
        row_key(table).alias("row_key"),
    )


def stored_trip_ids(trips: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ids of ``wanted`` (column ``_id``) that are stored in ``trips``.

    The store is only scanned: the distinct wanted ids are broadcast into a
    join over its trip_id column when they are few, so the store is
    never shuffled; otherwise both sides are shuffled on the id."""
    ids = wanted.select("_id").distinct()
    stored = trips.select(F.col("trip_id").alias("_id"))
    return join_small(stored, ids, "_id").distinct()


def feed_unique_violations(feed: DataFrame, trips: DataFrame) -> DataFrame:
    """Feed lines sharing a present, trimmed trip_id with another line of the
    same batch, or whose trip_id is already stored in trips, as integers.
    Lines of different batches are not compared."""
    lines = feed.where(present(F.col("trip_id"))).select("batch_id", "line_no", "trip_id")
    lines = lines.withColumn("_key", clean(F.col("trip_id")))
    shared = (
        lines.groupBy("batch_id", "_key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
    )
    in_batch = lines.join(shared, ["batch_id", "_key"], "left_semi")
    typed = lines.where(feed_id_valid(F.col("trip_id"))).withColumn("_id", feed_id(F.col("trip_id")))
    in_store = typed.join(stored_trip_ids(trips, typed.select("_id")), "_id", "left_semi")
    both = in_batch.select("batch_id", "line_no").unionByName(in_store.select("batch_id", "line_no"))
    return both.select(
        F.lit("trip_feed").alias("table_name"),
        F.lit("unique").alias("rule"),
        F.lit("trip_id").alias("column_name"),
        row_key("trip_feed").alias("row_key"),
    )


def unique_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows sharing a key value that must be unique, every row of a
    duplicated group reported; copies of a trip are one row.

    Trip ids are shuffled once, for the copies and for the feed."""
    tables = {**tables, "trips": dealt_by(tables["trips"].select("trip_id"), "trip_id")}
    parts = []
    for table, keys in UNIQUE_KEYS.items():
        for key in keys:
            parts.append(_duplicates(tables[table], table, key))
    parts.append(feed_unique_violations(tables["trip_feed"], tables["trips"].distinct()))
    return _union(parts)


def feed_reference_violations(feed: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Feed references to missing riders, routes or stations, checked on
    trimmed values that parse as integers; omitted values pass.  The feed
    is read once: each line's references are exploded into
    (column, parent, id) rows and checked with one anti-join per parent."""
    refs = [(column, parent, pkey) for table, column, parent, pkey in FOREIGN_KEYS if table == "trip_feed"]
    exploded = feed.select(
        "batch_id",
        "line_no",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(column).alias("column_name"), F.lit(parent).alias("parent"), feed_id(F.col(column)).alias("_ref"))
                    for column, parent, _ in refs
                ]
            )
        ).alias("r"),
    ).select("batch_id", "line_no", "r.column_name", "r.parent", "r._ref")
    exploded = exploded.where(F.col("_ref").isNotNull())
    parts = []
    for parent, pkey in sorted({(parent, pkey) for _, parent, pkey in refs}):
        keys = parents[parent].select(F.col(pkey).alias("_ref"))
        mine = exploded.where(F.col("parent") == F.lit(parent))
        missing = join_small(mine, keys, "_ref", "left_anti")
        parts.append(
            missing.select(
                F.lit("trip_feed").alias("table_name"),
                F.lit("foreign_key").alias("rule"),
                "column_name",
                row_key("trip_feed").alias("row_key"),
            )
        )
    return _union(parts)


def foreign_key_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """References to riders, routes, stations or modes that do not exist.
    NULL passes; copies of a trip give one row."""
    parts = []
    for table, column, parent, pkey in FOREIGN_KEYS:
        if table == "trip_feed":
            continue
        child = tables[table].where(F.col(column).isNotNull())
        keys = tables[parent].select(F.col(pkey).alias(column))
        missing = join_small(child, keys, column, "left_anti")
        parts.append(
            missing.select(
                F.lit(table).alias("table_name"),
                F.lit("foreign_key").alias("rule"),
                F.lit(column).alias("column_name"),
                row_key(table).alias("row_key"),
            )
        )
    parts.append(feed_reference_violations(tables["trip_feed"], tables))
    return _union(parts)
