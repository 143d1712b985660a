"""Insert typed trips into the store, each accepted or refused on its own."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.calendar import as_timestamp, ts_lit
from farebox.functions.joins import dealt_by, join_small
from farebox.plans.merge import append_and_merge
from farebox.sources.schemas import DEFAULTS, DOMAINS, FOREIGN_KEYS, LENGTH_LIMITS, REQUIRED, TRIPS
from farebox.sources.store import TripStore


def with_defaults(trips: DataFrame, now=None) -> DataFrame:
    """Fill NULLs of optional columns with the schema defaults; required columns stay as they are."""
    values = {c: v for c, v in DEFAULTS["trips"].items() if c not in REQUIRED["trips"]}
    filled = {c: F.coalesce(c, ts_lit(as_timestamp(now)) if v == "now" else F.lit(v)) for c, v in values.items()}
    return trips.select(*TRIPS.fieldNames()).withColumns(filled)


def stored_ids(store: TripStore, trips: DataFrame) -> DataFrame:
    """Ids of stored trips in the range of the given ones; Parquet statistics skip the files outside it."""
    low, high = trips.agg(F.min("trip_id"), F.max("trip_id")).first()
    return dealt_by(store.read("trips").where(F.col("trip_id").between(low, high)).select("trip_id"), "trip_id").distinct()


def checked_trips(trips: DataFrame, stored: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Add to distinct trips the sorted list of rules that each one breaks, as rule:column_name."""
    repeated = trips.groupBy("trip_id").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select("trip_id")
    taken = stored.unionByName(repeated).distinct().withColumn("_taken", F.lit(True))
    rows = join_small(trips, taken, "trip_id", "left")
    broken = [("unique:trip_id", F.col("_taken").isNotNull())]
    for table, column, parent, key in FOREIGN_KEYS:
        if table == "trips":
            known = dimensions[parent].select(F.col(key).alias(column)).distinct().withColumn(f"_known_{column}", F.lit(True))
            rows = join_small(rows, known, column, "left")
            broken.append((f"foreign_key:{column}", F.col(column).isNotNull() & F.col(f"_known_{column}").isNull()))
    broken += [(f"not_null:{c}", F.col(c).isNull()) for c in REQUIRED["trips"]]
    broken += [(f"length:{c}", F.length(c) > limit) for c, limit in LENGTH_LIMITS["trips"].items()]
    broken += [(f"domain:{c}", F.col(c).isNotNull() & ~F.col(c).isin(allowed)) for c, allowed in DOMAINS["trips"].items()]
    rules = F.array_sort(F.array_compact(F.array(*(F.when(fails, F.lit(rule)) for rule, fails in broken))))
    return rows.select(*TRIPS.fieldNames(), rules.alias("rules"))


def insert_trips(store: TripStore, trips: DataFrame, dimensions: Mapping[str, DataFrame], now=None) -> DataFrame:
    """Insert typed ``trips`` into the store and keep both summaries current.

    ``dimensions`` holds riders, transit_routes, transit_stations and
    travel_modes.  Repeated rows count once; rows that share a trip_id but
    differ are all refused.  The good trips go in with one commit, and a
    refused one holds up no other.  Returns, for each trip, whether it was
    inserted, the rules it breaks and the columns that have defaults.  That
    report is kept in the store's folder, so it does not change with later
    inserts."""
    store.begin()
    new = with_defaults(dealt_by(trips, "trip_id").distinct(), now)
    report = f"{store.new_folder('inserts')}"
    checked_trips(new, stored_ids(store, new), dimensions).write.mode("errorifexists").parquet(report)
    checked = store.spark.read.parquet(report)
    good = checked.where(F.size("rules") == 0).drop("rules")
    changes, written = append_and_merge(store, good, dimensions["transit_routes"], dimensions["travel_modes"], now=now)
    if written:
        store.commit(changes["tables"], {"job": "insert", "trips_written": written}, month_updates=changes["month_updates"])
    return checked.select("trip_id", (F.size("rules") == 0).alias("inserted"), "rules", "payment_method", "trip_status", "created_at")
