"""Correct and withdraw stored trips, and bring the summaries in line.

Summaries change by what the trips were and what they are now: the old
trips' figures come off and the new ones' go on.  So only the months and
riders at hand are worked on, and totals of trips that retention has
removed since stay counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators import summaries
from farebox.operators.summaries import RIDER_MONTH_KEY
from farebox.sources.schemas import TRIPS
from farebox.sources.store import MONTHLY_TABLES, TripStore

HOUR_KEY = ["route_id", "hour"]
PART = "_part"


def _negated(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.withColumns({c: (-F.col(c)).cast(rows.schema[c].dataType) for c in columns})


def _route_hours(prior: DataFrame, old: DataFrame, new: DataFrame, stored: DataFrame) -> DataFrame:
    """Trips per route and hour with ``old`` ones taken off and ``new`` ones added.

    ``stored`` holds the trips as they are afterwards.  They are looked
    through only for hours that lost a trip of their first or last day."""
    merged = summaries.merge_route_hours(prior, summaries.route_deltas(new))
    off = summaries.route_deltas(old).toDF(*HOUR_KEY, "off_trips", "off_revenue", "off_first", "off_last")
    less = merged.join(off, HOUR_KEY, "left").withColumns(
        {
            "trips": F.col("trips") - F.coalesce("off_trips", F.lit(0)),
            "revenue": (F.col("revenue") - F.coalesce("off_revenue", F.lit(0))).cast("decimal(18,2)"),
            "at_first": F.coalesce(F.col("off_first") <= F.col("first_trip_date"), F.lit(False)),
            "at_last": F.coalesce(F.col("off_last") >= F.col("last_trip_date"), F.lit(False)),
        }
    ).where("trips > 0")
    open_hours = less.where("at_first or at_last").select(*HOUR_KEY)
    days = stored.select("route_id", F.hour("start_time").cast("int").alias("hour"), "trip_date").join(open_hours, HOUR_KEY, "left_semi")
    days = days.groupBy(*HOUR_KEY).agg(F.min("trip_date").alias("first_day"), F.max("trip_date").alias("last_day"))
    return less.join(days, HOUR_KEY, "left").select(
        *HOUR_KEY, "trips", "revenue",
        F.when(F.col("at_first"), F.col("first_day")).otherwise(F.col("first_trip_date")).alias("first_trip_date"),
        F.when(F.col("at_last"), F.col("last_day")).otherwise(F.col("last_trip_date")).alias("last_trip_date"),
    )


def replace_trips(store: TripStore, trips: DataFrame, months: list[str], routes: DataFrame, modes: DataFrame, now=None) -> tuple[dict, DataFrame, DataFrame]:
    """Write the store with some trips of ``months`` replaced or removed.

    ``trips`` holds every stored trip of these months as ``old``; where
    ``changed`` is true, ``new`` takes its place, or nothing if it is NULL.
    One pass writes the trips that stay, those that go and those that come,
    each apart.  Returns the arguments of the commit, so that the caller can
    publish its own changes with it, and the trips that go and come."""
    def row(side: str, part: str):
        return F.struct(F.lit(part).alias(PART), *(F.col(f"{side}.{c}").alias(c) for c in TRIPS.fieldNames()))

    rows = F.when(~F.col("changed"), F.array(row("old", "stays"))).when(F.col("new").isNull(), F.array(row("old", "goes")))
    parts = store.write_month_parts("trips", trips.select(F.inline(rows.otherwise(F.array(row("old", "goes"), row("new", "comes"))))), PART)
    stays, goes, comes = (parts.get(part, {}) for part in ("stays", "goes", "comes"))
    old, new = store.read_written("trips", goes), store.read_written("trips", comes)
    if not goes:
        return {"tables": {}}, old, new

    before = store.month_paths("trips")
    read, months = set(months), sorted({*goes, *comes})
    folders = {m: (stays if m in read else before).get(m, []) + comes.get(m, []) for m in months}
    updates, drops = {"trips": {m: f for m, f in folders.items() if f}}, {"trips": [m for m, f in folders.items() if not f]}

    on, off = (summaries.rider_month_parts(rows, routes, modes) for rows in (new, old))
    parts = store.keep("rider_month_parts", on.unionByName(_negated(off, "trips", "spent", "distance")))
    rider_months = summaries.merged_rider_months(
        store.read_months("rider_months", months), store.read_months("rider_month_modes", months), *summaries.deltas_from_parts(parts), now
    )
    left = rider_months.withColumn("total_trips", F.when(F.col("total_trips") > 0, F.col("total_trips")))
    for name, written in store.write_rider_months(left).items():
        updates[name], drops[name] = written, [m for m in months if m not in written]

    stored = store.read_written("trips", before | folders)
    hours = store.write("route_hours", _route_hours(store.read("route_hours"), old, new, stored))
    touched = old.select("route_id").union(new.select("route_id")).distinct()
    state = summaries.route_state_from_hours(store.spark.read.parquet(hours).join(touched, "route_id", "left_semi"), now)
    others = store.read("route_state").join(touched, "route_id", "left_anti")
    tables = {"route_hours": [hours], "route_state": [store.write("route_state", others.unionByName(state))]}
    return {"tables": tables, "month_updates": updates, "month_drops": drops}, old, new


def correct_trips(store: TripStore, corrections: DataFrame, routes: DataFrame, modes: DataFrame, now=None) -> DataFrame:
    """Apply ``corrections`` to the stored trips and both summaries in one commit.

    ``corrections`` has the columns of trips, as they should be, and
    ``withdrawn``, true for trips to remove; one row per trip_id, copies
    aside.  Trips that the store lacks are left out, so applying the same
    corrections again changes nothing.  Returns the rider-months that a
    trip left or entered with their figures afterwards: zeros and no mode
    where no trip is left."""
    store.begin()
    fields = TRIPS.fieldNames()
    month = MONTHLY_TABLES["trips"]().alias("month")
    content = F.xxhash64(*fields, *(F.col(c).isNull() for c in fields)).alias("content")
    # Ids and hashes tell which months have trips to change; only these are read and written in full.
    listed = corrections.select("trip_id", "withdrawn", content.alias("wanted"))
    differing = store.read("trips").select("trip_id", month, content).join(listed, "trip_id").where("withdrawn or content != wanted")
    months = [r["month"] for r in differing.select("month").distinct().collect()]  # bounded by the calendar

    wanted = corrections.select("trip_id", "withdrawn", F.struct(*fields).alias("new")).distinct()
    same = F.forall(F.array(*(F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in fields)), lambda equal: equal)
    changed = F.col("new").isNotNull() & F.coalesce(F.col("withdrawn") | ~same, F.lit(False))
    trips = store.read_months("trips", months).join(wanted, "trip_id", "left").withColumn("old", F.struct(*fields)).select("old", changed.alias("changed"), F.when(~F.col("withdrawn"), F.col("new")).alias("new"))
    changes, old, new = replace_trips(store, trips, months, routes, modes, now)
    if not old.isEmpty():
        store.commit(info={"job": "corrections"}, **changes)

    places = [t.select("trip_id", "user_id", F.year("trip_date").alias("year"), F.month("trip_date").alias("month"), F.lit(side).alias("side")) for side, t in enumerate((old, new))]
    moved = places[0].union(places[1]).groupBy("trip_id", *RIDER_MONTH_KEY).agg(F.min("side").alias("first"), F.max("side").alias("last"))
    moved = moved.where("first = last").select(*RIDER_MONTH_KEY).distinct()
    figures = moved.join(store.read("rider_months"), RIDER_MONTH_KEY, "left")
    zeros = {"total_trips": "bigint", "total_spent": "decimal(18,2)", "total_distance": "decimal(18,2)", "avg_trip_cost": "decimal(6,2)"}
    return figures.select(*RIDER_MONTH_KEY, *(F.coalesce(c, F.lit(0)).cast(kind).alias(c) for c, kind in zeros.items()), "most_used_mode")
