"""Reporting views: modes, routes, peak times, riders, revenue and BI facts.

Every report is a lazy DataFrame built from the trip fact and its small
dimensions.  Shared rules:

* Rows sharing a trip_id are exact copies and count once
  (``distinct_trips``).
* No report filters on trip_status: cancelled and unfinished trips count.
* Calendar fields come from trip_date and hours from start_time, even where
  the two disagree.
* Small dimensions (modes, routes, stations) are broadcast after a size
  check; riders grow with the data and are joined by shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.calendar import (
    as_date,
    day_name,
    day_type,
    month_start,
    months_before,
    time_period,
    weekday,
)
from farebox.functions.joins import dealt_by, distinct_trips, join_small
from farebox.functions.measures import ratio, total

# Usage tiers: (label, exclusive lower bound on trips), highest first.
ROUTE_USAGE_TIERS = [("High Usage", 1000), ("Medium Usage", 500)]
ROUTE_USAGE_DEFAULT = "Low Usage"
RIDER_SEGMENTS = [("Heavy User", 100), ("Regular User", 50), ("Occasional User", 10)]
RIDER_SEGMENT_DEFAULT = "Light User"


def _tier(count_col, tiers, default):
    expr = None
    for label, bound in tiers:
        expr = F.when(count_col > bound, F.lit(label)) if expr is None else expr.when(count_col > bound, F.lit(label))
    return expr.otherwise(F.lit(default))


def route_modes(routes: DataFrame, modes: DataFrame) -> DataFrame:
    """Routes whose mode_id is a known mode, with the mode's name and tariff."""
    return routes.join(
        modes.select("mode_id", "mode_name", "base_fare", "fare_per_mile"),
        "mode_id",
        "inner",
    )


def trips_with_mode(trips: DataFrame, routes: DataFrame, modes: DataFrame, *columns: str) -> DataFrame:
    """Distinct trips on routes of a known mode, with mode_id and mode_name.

    Routes and modes are joined one after the other: Spark takes the join of
    both for a large table, and would shuffle the trips for it."""
    joined = join_small(trips.select("trip_id", "route_id", *[c for c in columns if c != "route_id"]), routes.select("route_id", "mode_id"), "route_id")
    joined = join_small(joined, modes.select("mode_id", "mode_name"), "mode_id")
    return dealt_by(joined.select("trip_id", "mode_id", "mode_name", *columns), "trip_id").distinct()


def mode_comparison(trips: DataFrame, routes: DataFrame, modes: DataFrame) -> DataFrame:
    """Trips, revenue, average fare and distance, distinct riders and last
    trip date per transport mode, busiest mode first."""
    t = trips_with_mode(trips, routes, modes, "user_id", "fare_paid", "distance_traveled", "trip_date")
    out = t.groupBy("mode_id", "mode_name").agg(
        F.count(F.lit(1)).alias("total_trips"),
        total("fare_paid").alias("total_revenue"),
        F.sum("distance_traveled").alias("_dist"),
        F.count("distance_traveled").alias("_dist_n"),
        F.count_distinct("user_id").alias("unique_users"),
        F.max("trip_date").alias("last_trip_date"),
    )
    return out.select(
        "mode_name",
        "total_trips",
        "total_revenue",
        ratio(F.col("total_revenue"), F.col("total_trips")).alias("avg_fare"),
        ratio(F.col("_dist"), F.col("_dist_n")).alias("avg_distance"),
        "unique_users",
        "last_trip_date",
    ).orderBy(F.desc("total_trips"), "mode_name")


def trailing_trips(trips: DataFrame, as_of: dt.date | str | None, months: int) -> DataFrame:
    """Trips dated on or after ``as_of`` minus ``months`` months, with no
    upper bound.  The bound is a literal, so it reaches the Parquet scan."""
    cutoff = months_before(as_date(as_of), months)
    return trips.where(F.col("trip_date") >= F.lit(cutoff))


def peak_usage(trips: DataFrame, as_of: dt.date | str | None = None, months: int = 6) -> DataFrame:
    """Trips and revenue per start hour and weekday (0 = Sunday) over a
    trailing window, busiest cell first."""
    t = distinct_trips(trailing_trips(trips, as_of, months), "trip_date", "start_time", "fare_paid")
    out = t.groupBy(
        F.hour("start_time").cast("int").alias("hour_of_day"),
        weekday(F.col("trip_date")).alias("day_of_week"),
    ).agg(F.count(F.lit(1)).alias("trip_count"), total("fare_paid").alias("total_revenue"))
    return out.select(
        "hour_of_day",
        "day_of_week",
        "trip_count",
        ratio(F.col("total_revenue"), F.col("trip_count")).alias("avg_fare"),
        "total_revenue",
        day_name(F.col("day_of_week")).alias("day_name"),
    ).orderBy(F.desc("trip_count"), "hour_of_day", "day_of_week")


def revenue_trends(trips: DataFrame, as_of: dt.date | str | None = None, months: int = 6) -> DataFrame:
    """Monthly trips, revenue, average fare, riders and distance over a
    trailing window, oldest month first."""
    t = distinct_trips(trailing_trips(trips, as_of, months), "trip_date", "user_id", "fare_paid", "distance_traveled")
    out = t.groupBy(month_start(F.col("trip_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("total_trips"),
        total("fare_paid").alias("total_revenue"),
        F.count_distinct("user_id").alias("unique_users"),
        total("distance_traveled").alias("total_distance"),
    )
    return out.select(
        "month",
        "total_trips",
        "total_revenue",
        ratio(F.col("total_revenue"), F.col("total_trips")).alias("avg_fare"),
        "unique_users",
        "total_distance",
    ).orderBy("month")


def rider_activity(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Lifetime activity per user_id occurring in trips: trips, spend,
    distinct modes of the trips' routes and distinct active months.

    Trips are dealt by rider and month, where copies meet as well, so only
    one row per rider-month is shuffled again."""
    t = trips.select("trip_id", "user_id", "route_id", "fare_paid", month_start(F.col("trip_date")).alias("month"))
    t = join_small(dealt_by(t, "user_id", "month").distinct(), routes.select("route_id", "mode_id"), "route_id", "left")
    months = t.groupBy("user_id", "month").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare_paid").alias("spent"), F.collect_set("mode_id").alias("modes")
    )
    return months.groupBy("user_id").agg(
        F.sum("trips").alias("total_trips"),
        total("spent").alias("total_spent"),
        F.size(F.array_distinct(F.flatten(F.collect_set("modes")))).cast("bigint").alias("modes_used"),
        F.count("month").alias("active_months"),
    )


def rider_segments(riders: DataFrame, trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Every registered rider with lifetime activity and a usage segment;
    riders without trips have zero counts and NULL spend.  Unsorted, for
    use as a building block."""
    activity = rider_activity(trips, routes)
    joined = riders.select("user_id", "username", "preferred_payment_method").join(activity, "user_id", "left")
    trips_n = F.coalesce(F.col("total_trips"), F.lit(0)).cast("bigint")
    return joined.select(
        "user_id",
        "username",
        "preferred_payment_method",
        trips_n.alias("total_trips"),
        "total_spent",
        ratio(F.col("total_spent"), F.col("total_trips")).alias("avg_trip_cost"),
        F.coalesce(F.col("modes_used"), F.lit(0)).cast("bigint").alias("modes_used"),
        F.coalesce(F.col("active_months"), F.lit(0)).cast("bigint").alias("active_months"),
        _tier(trips_n, RIDER_SEGMENTS, RIDER_SEGMENT_DEFAULT).alias("user_segment"),
    )


def user_segmentation(riders: DataFrame, trips: DataFrame, routes: DataFrame) -> DataFrame:
    """``rider_segments``, most active rider first."""
    return rider_segments(riders, trips, routes).orderBy(F.desc("total_trips"), "user_id")


TRIP_MASTER_COLUMNS = [
    "trip_id",
    "user_id",
    "username",
    "preferred_payment_method",
    "route_name",
    "transportation_mode",
    "start_station",
    "end_station",
    "start_city",
    "end_city",
    "trip_date",
    "year",
    "month",
    "day_of_week",
    "hour",
    "fare_paid",
    "distance_traveled",
    "payment_method",
    "route_distance",
    "estimated_duration_minutes",
    "day_type",
    "time_period",
]


def trip_master(
    trips: DataFrame,
    riders: DataFrame,
    routes: DataFrame,
    modes: DataFrame,
    stations: DataFrame,
) -> DataFrame:
    """Denormalized trip fact for BI tools: one row per distinct trip of a
    known rider on a route of a known mode, with station names and cities
    (NULL when the station is NULL or unknown), calendar fields and
    rush-period labels."""
    t = distinct_trips(
        trips,
        "user_id",
        "route_id",
        "start_station_id",
        "end_station_id",
        "trip_date",
        "start_time",
        "fare_paid",
        "distance_traveled",
        "payment_method",
    )
    rm = route_modes(
        routes.select("route_id", "route_name", "mode_id", "distance_miles", "estimated_duration_minutes"),
        modes,
    ).select(
        "route_id",
        "route_name",
        F.col("mode_name").alias("transportation_mode"),
        F.col("distance_miles").alias("route_distance"),
        "estimated_duration_minutes",
    )
    t = join_small(t, rm, "route_id")
    st = stations.select("station_id", "station_name", "city")
    t = join_small(
        t,
        st.select(
            F.col("station_id").alias("start_station_id"),
            F.col("station_name").alias("start_station"),
            F.col("city").alias("start_city"),
        ),
        "start_station_id",
        "left",
    )
    t = join_small(
        t,
        st.select(
            F.col("station_id").alias("end_station_id"),
            F.col("station_name").alias("end_station"),
            F.col("city").alias("end_city"),
        ),
        "end_station_id",
        "left",
    )
    t = t.join(riders.select("user_id", "username", "preferred_payment_method"), "user_id", "inner")
    dow = weekday(F.col("trip_date"))
    hour = F.hour("start_time").cast("int")
    return t.select(
        *TRIP_MASTER_COLUMNS[:10],
        "trip_date",
        F.year("trip_date").cast("int").alias("year"),
        F.month("trip_date").cast("int").alias("month"),
        dow.alias("day_of_week"),
        hour.alias("hour"),
        "fare_paid",
        "distance_traveled",
        "payment_method",
        "route_distance",
        "estimated_duration_minutes",
        day_type(dow).alias("day_type"),
        time_period(hour).alias("time_period"),
    )


def kpi_trips(trips: DataFrame, riders: DataFrame, routes: DataFrame, modes: DataFrame) -> DataFrame:
    """The rows of ``trip_master`` with only the columns that KPIs and
    rush-period reports need, so that fewer columns are shuffled and no
    station is joined."""
    t = distinct_trips(trips, "user_id", "route_id", "trip_date", "start_time", "fare_paid", "distance_traveled")
    rm = route_modes(routes.select("route_id", "route_name", "mode_id"), modes).select(
        "route_id", "route_name", F.col("mode_name").alias("transportation_mode")
    )
    return join_small(t, rm, "route_id").join(riders.select("user_id"), "user_id", "inner").select(
        "user_id",
        "route_name",
        "transportation_mode",
        "trip_date",
        "fare_paid",
        "distance_traveled",
        day_type(weekday(F.col("trip_date"))).alias("day_type"),
        time_period(F.hour("start_time").cast("int")).alias("time_period"),
    )


def _kpis(master: DataFrame, distinct_count) -> DataFrame:
    out = master.agg(
        distinct_count("user_id").alias("total_users"),
        F.count(F.lit(1)).alias("total_trips"),
        total("fare_paid").alias("total_revenue"),
        distinct_count("route_name").alias("active_routes"),
        distinct_count("transportation_mode").alias("active_modes"),
        F.min("trip_date").alias("data_start_date"),
        F.max("trip_date").alias("data_end_date"),
        total("distance_traveled").alias("total_distance"),
        F.count("distance_traveled").alias("_dist_n"),
    )
    return out.select(
        "total_users",
        "total_trips",
        "total_revenue",
        ratio(F.col("total_revenue"), F.col("total_trips")).alias("avg_fare"),
        "active_routes",
        "active_modes",
        "data_start_date",
        "data_end_date",
        "total_distance",
        ratio(F.col("total_distance"), F.col("_dist_n")).alias("avg_distance"),
    )


def kpi_summary(master: DataFrame) -> DataFrame:
    """System-wide KPIs in one row over the rows of ``trip_master`` or ``kpi_trips``; route
    names (not ids) are counted, so same-named routes count once."""
    return _kpis(master, F.count_distinct)


def approx_kpi_summary(master: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``kpi_summary`` with HyperLogLog++ distinct counts (relative standard
    deviation ``rsd``) for riders, route names and modes; the other columns
    are exact.  The sketches merge map-side, so no distinct values are
    shuffled."""
    return _kpis(master, lambda c: F.approx_count_distinct(c, rsd))


def rider_route_counts(trips: DataFrame) -> DataFrame:
    """Distinct trips and fares per (user_id, route_id)."""
    t = distinct_trips(trips, "user_id", "route_id", "fare_paid")
    return t.groupBy("user_id", "route_id").agg(
        F.count(F.lit(1)).alias("trips"), total("fare_paid").alias("spent")
    )


def favorite_route(trips: DataFrame, routes: DataFrame, pair_counts: DataFrame | None = None) -> DataFrame:
    """Each rider's most ridden known route; ties go to the lowest route_id.

    The choice is an aggregate (the minimum of (-trips, route_id)), so a
    rider's routes are never gathered in one place."""
    counts = rider_route_counts(trips) if pair_counts is None else pair_counts
    known = join_small(counts, routes.select("route_id", "route_name"), "route_id")
    best = known.groupBy("user_id").agg(
        F.min(F.struct((-F.col("trips")).alias("neg"), F.col("route_id").alias("rid"), F.col("route_name").alias("name"))).alias("b")
    )
    return best.select(
        "user_id",
        F.col("b.rid").alias("favorite_route_id"),
        F.col("b.name").alias("favorite_route"),
        (-F.col("b.neg")).alias("trip_count"),
    )


def lifetime_stats(trips: DataFrame, pair_counts: DataFrame | None = None) -> DataFrame:
    """Distinct trips and their fare sum per user_id over all stored trips."""
    if pair_counts is None:
        t = distinct_trips(trips, "user_id", "fare_paid")
        return t.groupBy("user_id").agg(
            F.count(F.lit(1)).alias("total_trips"), total("fare_paid").alias("total_spending")
        )
    return pair_counts.groupBy("user_id").agg(
        F.sum("trips").cast("bigint").alias("total_trips"), total("spent").alias("total_spending")
    )


def month_bounds(as_of: dt.date) -> tuple[dt.date, dt.date]:
    first = as_of.replace(day=1)
    nxt = dt.date(first.year + (first.month == 12), first.month % 12 + 1, 1)
    return first, nxt - dt.timedelta(days=1)


def user_dashboard(trips: DataFrame, routes: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Dashboard figures for every rider at once: trips and spend in the
    month of ``as_of``, favourite route, lifetime trips and spend.  A rider
    without a trip that month or without a trip on a known route has no
    row.  One aggregate per rider and route holds all figures, those of the
    current month as conditional sums, so trips are read and shuffled once."""
    first, last = month_bounds(as_date(as_of))
    this_month = F.col("trip_date").between(F.lit(first), F.lit(last))
    pairs = distinct_trips(trips, "user_id", "route_id", "trip_date", "fare_paid").groupBy("user_id", "route_id").agg(
        F.count(F.lit(1)).alias("trips"),
        total("fare_paid").alias("spent"),
        F.count(F.when(this_month, True)).alias("month_trips"),
        total(F.when(this_month, F.col("fare_paid"))).alias("month_spent"),
    )
    named = join_small(pairs, routes.select("route_id", "route_name", F.lit(True).alias("known")), "route_id", "left")
    most_ridden = F.min(F.when(F.col("known"), F.struct((-F.col("trips")).alias("neg"), "route_id", "route_name")))
    riders = named.groupBy("user_id").agg(
        F.sum("month_trips").alias("current_month_trips"),
        total("month_spent").alias("current_month_spending"),
        most_ridden.alias("favorite"),
        F.sum("trips").alias("total_lifetime_trips"),
        total("spent").alias("total_lifetime_spending"),
    )
    return riders.where("current_month_trips > 0 and favorite is not null").select(
        "user_id",
        "current_month_trips",
        "current_month_spending",
        F.col("favorite.route_name").alias("favorite_route"),
        "total_lifetime_trips",
        "total_lifetime_spending",
    )


def rider_dashboard_lookup(
    trips: DataFrame, routes: DataFrame, user_id: int = 1, as_of: dt.date | str | None = None
) -> DataFrame:
    """``user_dashboard`` for one rider: zero or one row.  The rider filter
    is a literal on user_id, so Parquet row-group statistics skip the other
    riders' data."""
    mine = trips.where(F.col("user_id") == F.lit(user_id))
    return user_dashboard(mine, routes, as_of).drop("user_id")


def route_optimization(routes: DataFrame, modes: DataFrame, route_summary: DataFrame) -> DataFrame:
    """Routes of a known mode ranked by revenue, with revenue per trip and
    per route mile, daily trip rate and usage tier.  Unused routes keep
    NULL measures and the lowest tier."""
    rm = route_modes(routes.select("route_id", "route_name", "mode_id", "distance_miles"), modes)
    summary = route_summary.select("route_id", "total_trips", "total_revenue", "avg_trips_per_day")
    out = rm.join(summary, "route_id", "left")
    return out.select(
        "route_id",
        "route_name",
        "mode_name",
        "total_trips",
        "total_revenue",
        "avg_trips_per_day",
        "distance_miles",
        ratio(F.col("total_revenue"), F.col("total_trips")).alias("avg_revenue_per_trip"),
        ratio(F.col("total_revenue"), F.col("distance_miles")).alias("revenue_per_mile"),
        _tier(F.col("total_trips"), ROUTE_USAGE_TIERS, ROUTE_USAGE_DEFAULT).alias("usage_category"),
    ).orderBy(F.desc_nulls_last("total_revenue"), "route_id")


def monthly_user_spending(summaries: DataFrame, riders: DataFrame) -> DataFrame:
    """Rider-month summaries of registered riders with their username,
    newest month and biggest spender first."""
    out = summaries.join(riders.select("user_id", "username"), "user_id", "inner")
    return out.select(
        "user_id",
        "username",
        "year",
        "month",
        "total_trips",
        "total_spent",
        "total_distance",
        "avg_trip_cost",
        "most_used_mode",
    ).orderBy(F.desc("year"), F.desc("month"), F.desc("total_spent"), "user_id")


def trip_master_filter(
    master: DataFrame,
    segments: DataFrame,
    date_from: dt.date | str | None = None,
    date_to: dt.date | str | None = None,
    modes: Sequence[str] | None = None,
    route_names: Sequence[str] | None = None,
    payment_methods: Sequence[str] | None = None,
    user_segments: Sequence[str] | None = None,
) -> DataFrame:
    """Dashboard filters over ``trip_master`` with each trip's rider
    segment added.  A ``None`` filter is not applied; values match exactly
    as stored.  Date bounds are literals on trip_date, so they reach the
    scan."""
    out = master
    if date_from is not None:
        out = out.where(F.col("trip_date") >= F.lit(as_date(date_from)))
    if date_to is not None:
        out = out.where(F.col("trip_date") <= F.lit(as_date(date_to)))
    if modes is not None:
        out = out.where(F.col("transportation_mode").isin(list(modes)))
    if route_names is not None:
        out = out.where(F.col("route_name").isin(list(route_names)))
    if payment_methods is not None:
        out = out.where(F.col("payment_method").isin(list(payment_methods)))
    seg = segments.select("user_id", "user_segment")
    if user_segments is not None:
        seg = seg.where(F.col("user_segment").isin(list(user_segments)))
    return out.join(seg, "user_id", "inner").select(*TRIP_MASTER_COLUMNS, "user_segment")
