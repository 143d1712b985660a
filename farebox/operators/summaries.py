"""Maintained summaries: rider-month totals, route totals and retention.

A summary is built from trips by aggregation, or maintained by merging
the aggregate of a batch of new trips into the prior state.  Counts and
sums merge by addition.  The most used mode and the busiest hour are not
additive, so the state also keeps trips per (rider, month, mode) and per
(route, hour), and a route's first and last trip dates; merging those
keeps every derived column equal to a full rebuild.

All aggregations first collapse repeated trip rows.  Route hours do so with
a shuffle keyed on route, hour and year, so a hot route is spread over
these, and little is left to add up afterwards.  Rider-months take one
shuffle keyed on rider and month for both, so a hot rider is spread over
the months.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.calendar import DEFAULT_UPSERT_CUTOFF, as_date, as_timestamp, months_before, ts_lit
from farebox.functions.joins import dealt_by, distinct_trips, join_small, ranged_by
from farebox.functions.measures import TOTAL_TYPE, rounded_mean, rounded_mean_or_zero, total, total_or_zero
from farebox.operators.reports import route_modes

RIDER_MONTH_KEY = ["user_id", "year", "month"]
MONTH_ORDER = ["year", "month", "user_id"]

SUMMARY_COLUMNS = [
    "user_id",
    "year",
    "month",
    "total_trips",
    "total_spent",
    "total_distance",
    "avg_trip_cost",
    "most_used_mode",
    "last_updated",
]

ROUTE_STATE_COLUMNS = [
    "route_id",
    "total_trips",
    "total_revenue",
    "first_trip_date",
    "last_trip_date",
    "avg_trips_per_day",
    "peak_usage_hour",
    "last_updated",
]

ROUTE_SUMMARY_COLUMNS = [
    "route_id",
    "total_trips",
    "total_revenue",
    "avg_trips_per_day",
    "peak_usage_hour",
    "last_updated",
]


def _year_month(date_col: Column) -> list[Column]:
    return [F.year(date_col).cast("int").alias("year"), F.month(date_col).cast("int").alias("month")]


def _with_mode_name(trips: DataFrame, routes: DataFrame, modes: DataFrame) -> DataFrame:
    """Attach mode_name (NULL for unknown routes or modes) by a broadcast left join."""
    rm = route_modes(routes.select("route_id", "mode_id"), modes).select("route_id", "mode_name")
    return join_small(trips, rm, "route_id", "left")


def _trips_by_rider_month(trips: DataFrame, *columns: str, by_range: bool = False) -> DataFrame:
    """Distinct trips with their year and month in place of the date.

    Rows are dealt by rider and month, or by ranges of month and rider.
    Copies of a trip meet there as well, so one shuffle serves to collapse
    them and to add up rider-months."""
    t = trips.select("trip_id", "user_id", "route_id", *_year_month(F.col("trip_date")), *columns)
    return (ranged_by(t, *MONTH_ORDER) if by_range else dealt_by(t, *RIDER_MONTH_KEY)).distinct()


def _best(count_col: Column, value_col: Column) -> Column:
    """Aggregate: the value with the largest count, the smallest value on ties."""
    return F.min(F.when(value_col.isNotNull(), F.struct((-count_col).alias("neg"), value_col.alias("v"))))


def rider_month_parts(trips: DataFrame, routes: DataFrame, modes: DataFrame, by_range: bool = False) -> DataFrame:
    """Distinct trips, spend and distance per (user_id, year, month, mode_name); the mode is NULL where it is unknown."""
    t = _with_mode_name(_trips_by_rider_month(trips, "fare_paid", "distance_traveled", by_range=by_range), routes, modes)
    return t.groupBy(*RIDER_MONTH_KEY, "mode_name").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare_paid").alias("spent"), F.sum("distance_traveled").alias("distance")
    )


def deltas_from_parts(parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rider_month_parts`` as ``merge_rider_months`` takes them: a
    rider-month's totals come in one row per mode, which the merge adds up."""
    totals = parts.select(
        *RIDER_MONTH_KEY,
        F.col("trips").alias("total_trips"),
        F.col("spent").cast(TOTAL_TYPE).alias("total_spent"),
        F.coalesce("distance", F.lit(0)).cast(TOTAL_TYPE).alias("total_distance"),
    )
    return totals, parts.where(F.col("mode_name").isNotNull()).select(*RIDER_MONTH_KEY, "mode_name", "trips")


def _mode_list() -> Column:
    """Aggregate: the trips of each known mode."""
    known = F.col("mode_name").isNotNull() & (F.col("trips") > 0)  # corrections take trips off
    return F.collect_list(F.when(known, F.struct("mode_name", "trips")))


def rider_months_with_modes(
    trips: DataFrame, routes: DataFrame, modes: DataFrame, now: dt.datetime | str | None = None, by_range: bool = True
) -> DataFrame:
    """``monthly_summary_build`` with the trips of each mode in the list
    ``modes``, from one shuffle.  It leaves the rows in order of months, to
    be written, or else dealt by rider-month, to be joined."""
    return _summary_of_parts(rider_month_parts(trips, routes, modes, by_range), now, _mode_list().alias("modes"))


def monthly_summary_build(
    trips: DataFrame, routes: DataFrame, modes: DataFrame, now: dt.datetime | str | None = None
) -> DataFrame:
    """Rider-month totals from all trips: trips, spend, distance (NULL adds
    0), average cost rounded half up and the most used mode."""
    return _summary_of_parts(rider_month_parts(trips, routes, modes), now)


def _summary_of_parts(parts: DataFrame, now: dt.datetime | str | None, *more: Column) -> DataFrame:
    out = parts.groupBy(*RIDER_MONTH_KEY).agg(
        F.sum("trips").alias("total_trips"),
        total("spent").alias("total_spent"),
        total_or_zero("distance").alias("total_distance"),
        _best(F.col("trips"), F.col("mode_name")).getField("v").alias("most_used_mode"),
        *more,
    )
    return out.select(
        *RIDER_MONTH_KEY,
        "total_trips",
        "total_spent",
        "total_distance",
        rounded_mean_or_zero(F.col("total_spent"), F.col("total_trips")).alias("avg_trip_cost"),
        "most_used_mode",
        ts_lit(as_timestamp(now)).alias("last_updated"),
        *out.columns[len(RIDER_MONTH_KEY) + 4 :],
    )


def avg_trip_cost(summaries: DataFrame) -> DataFrame:
    """Average cost per trip of each rider-month from its merged totals,
    rounded half up to 2 places; 0.00 for a month without trips."""
    return summaries.select(
        *RIDER_MONTH_KEY,
        rounded_mean_or_zero(F.col("total_spent"), F.col("total_trips")).alias("avg_trip_cost"),
    )


def rider_month_mode_counts(trips: DataFrame, routes: DataFrame, modes: DataFrame) -> DataFrame:
    """Distinct trips per (user_id, year, month, mode_name) on routes of a known mode."""
    t = _trips_by_rider_month(trips)
    rm = route_modes(routes.select("route_id", "mode_id"), modes).select("route_id", "mode_name")
    t = join_small(t, rm, "route_id", "inner")
    return t.groupBy(*RIDER_MONTH_KEY, "mode_name").agg(F.count(F.lit(1)).alias("trips"))


def most_used_mode(trips: DataFrame, routes: DataFrame, modes: DataFrame) -> DataFrame:
    """Most frequent mode per rider-month with its trip count; ties go to
    the name that sorts first."""
    counts = rider_month_mode_counts(trips, routes, modes)
    best = counts.groupBy(*RIDER_MONTH_KEY).agg(_best(F.col("trips"), F.col("mode_name")).alias("b"))
    return best.select(
        *RIDER_MONTH_KEY,
        F.col("b.v").alias("most_used_mode"),
        (-F.col("b.neg")).alias("mode_trips"),
    )


def route_hour_counts(trips: DataFrame) -> DataFrame:
    """Per (route_id, start hour): distinct trips, fares and trip-date range.

    Copies of a trip share its route, hour and year.  Dealt by these, most
    trips of a route and hour are added up where their copies are dropped,
    and only sums go through the second shuffle."""
    hour, year = F.hour("start_time").cast("int").alias("hour"), F.year("trip_date").alias("year")
    t = dealt_by(trips.select("trip_id", "route_id", "trip_date", hour, year, "fare_paid"), "route_id", "hour", "year").distinct()
    return t.groupBy("route_id", "hour").agg(
        F.count(F.lit(1)).alias("trips"),
        total("fare_paid").alias("revenue"),
        F.min("trip_date").alias("first_trip_date"),
        F.max("trip_date").alias("last_trip_date"),
    )


def _daily_rate(trips_col: Column, first_col: Column, last_col: Column) -> Column:
    days = F.datediff(last_col, first_col) + F.lit(1)
    return rounded_mean(trips_col, days, 2, 18).cast(TOTAL_TYPE)


def route_state_from_hours(hours: DataFrame, now: dt.datetime | str | None = None) -> DataFrame:
    """Route totals, daily trip rate and busiest hour from per-hour counts."""
    out = hours.groupBy("route_id").agg(
        F.sum("trips").cast("bigint").alias("total_trips"),
        F.sum("revenue").cast(TOTAL_TYPE).alias("total_revenue"),
        F.min("first_trip_date").alias("first_trip_date"),
        F.max("last_trip_date").alias("last_trip_date"),
        _best(F.col("trips"), F.col("hour")).alias("b"),
    )
    return out.select(
        "route_id",
        "total_trips",
        "total_revenue",
        "first_trip_date",
        "last_trip_date",
        _daily_rate(F.col("total_trips"), F.col("first_trip_date"), F.col("last_trip_date")).alias(
            "avg_trips_per_day"
        ),
        F.col("b.v").alias("peak_usage_hour"),
        ts_lit(as_timestamp(now)).alias("last_updated"),
    )


def route_summary_build(trips: DataFrame, now: dt.datetime | str | None = None) -> DataFrame:
    """Per-route totals from all trips: trips, revenue, daily trip rate over
    the span of trip dates and busiest start hour (lowest on ties)."""
    return route_state_from_hours(route_hour_counts(trips), now).select(*ROUTE_SUMMARY_COLUMNS)


def avg_trips_per_day(trips: DataFrame) -> DataFrame:
    """Daily trip rate per route over its first to last trip date, both included."""
    t = distinct_trips(trips, "route_id", "trip_date")
    out = t.groupBy("route_id").agg(
        F.min("trip_date").alias("first_trip_date"),
        F.max("trip_date").alias("last_trip_date"),
        F.count(F.lit(1)).alias("total_trips"),
    )
    return out.select(
        "route_id",
        "first_trip_date",
        "last_trip_date",
        "total_trips",
        _daily_rate(F.col("total_trips"), F.col("first_trip_date"), F.col("last_trip_date")).alias(
            "avg_trips_per_day"
        ),
    )


def peak_usage_hour(trips: DataFrame) -> DataFrame:
    """Busiest start hour per route with its trip count, lowest hour on ties."""
    best = route_hour_counts(trips).groupBy("route_id").agg(_best(F.col("trips"), F.col("hour")).alias("b"))
    return best.select("route_id", F.col("b.v").alias("peak_usage_hour"), (-F.col("b.neg")).alias("peak_trips"))


# ---------------------------------------------------------------------------
# Incremental maintenance


def rider_month_deltas(batch: DataFrame, routes: DataFrame, modes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Aggregate a batch of new trips into rider-month totals and
    rider-month-mode counts, ready to merge."""
    t = _with_mode_name(_trips_by_rider_month(batch, "fare_paid", "distance_traveled"), routes, modes)
    key = RIDER_MONTH_KEY
    totals = t.groupBy(*key).agg(
        F.count(F.lit(1)).alias("total_trips"),
        total("fare_paid").alias("total_spent"),
        total_or_zero("distance_traveled").alias("total_distance"),
    )
    mode_counts = (
        t.where(F.col("mode_name").isNotNull()).groupBy(*key, "mode_name").agg(F.count(F.lit(1)).alias("trips"))
    )
    return totals, mode_counts


def summaries_from_parts(totals: DataFrame, mode_counts: DataFrame, now: dt.datetime | str | None = None) -> DataFrame:
    """Rider-month summary rows from rider-month totals and mode counts
    (as ``rider_month_deltas`` returns them), stamped ``last_updated = now``."""
    best = mode_counts.groupBy(*RIDER_MONTH_KEY).agg(
        _best(F.col("trips"), F.col("mode_name")).getField("v").alias("most_used_mode")
    )
    out = totals.join(best, RIDER_MONTH_KEY, "left")
    return out.select(
        *RIDER_MONTH_KEY,
        "total_trips",
        "total_spent",
        "total_distance",
        rounded_mean_or_zero(F.col("total_spent"), F.col("total_trips")).alias("avg_trip_cost"),
        "most_used_mode",
        ts_lit(as_timestamp(now)).alias("last_updated"),
    )


def merged_rider_months(
    prior: DataFrame,
    prior_modes: DataFrame,
    delta: DataFrame,
    delta_modes: DataFrame,
    now: dt.datetime | str | None = None,
) -> DataFrame:
    """Merge batch aggregates into the rider-month state, in one shuffle.

    Rider-months in the batch get the batch's counts and sums added (or
    start from zero), their average and most used mode recomputed over all
    their trips and ``last_updated = now``; other rider-months keep their
    row unchanged.  Rows come in order of months, with the trips of each
    mode in the list ``modes``; ``total_trips`` is NULL where there are only such."""
    totals = prior.select(*SUMMARY_COLUMNS, F.lit(False).alias("touched")).unionByName(
        delta.select(*RIDER_MONTH_KEY, "total_trips", "total_spent", "total_distance", F.lit(True).alias("touched")),
        allowMissingColumns=True,
    )
    counts = prior_modes.select(*RIDER_MONTH_KEY, "mode_name", "trips").unionByName(
        delta_modes.select(*RIDER_MONTH_KEY, "mode_name", "trips")
    )
    sums = [("trips", "bigint"), ("total_trips", "bigint"), ("total_spent", TOTAL_TYPE), ("total_distance", TOTAL_TYPE)]
    kept = ["avg_trip_cost", "most_used_mode", "last_updated", "touched"]
    stacked = totals.unionByName(counts, allowMissingColumns=True).repartitionByRange(*MONTH_ORDER)
    by_mode = stacked.groupBy(*MONTH_ORDER, "mode_name").agg(
        *(F.sum(c).cast(kind).alias(c) for c, kind in sums), *(F.max(c).alias(c) for c in kept)
    )
    merged = by_mode.groupBy(*MONTH_ORDER).agg(
        *(F.max(c).alias(c) for c in ("total_trips", "total_spent", "total_distance", *kept)),
        _best(F.when(F.col("trips") > 0, F.col("trips")), F.when(F.col("trips") > 0, F.col("mode_name"))).getField("v").alias("best_mode"),
        _mode_list().alias("modes"),
    )
    touched = F.col("touched")
    return merged.select(
        *RIDER_MONTH_KEY,
        "total_trips",
        "total_spent",
        "total_distance",
        F.when(touched, rounded_mean_or_zero(F.col("total_spent"), F.col("total_trips"))).otherwise(F.col("avg_trip_cost")).alias("avg_trip_cost"),
        F.when(touched, F.col("best_mode")).otherwise(F.col("most_used_mode")).alias("most_used_mode"),
        F.when(touched, ts_lit(as_timestamp(now))).otherwise(F.col("last_updated")).alias("last_updated"),
        "modes",
    )


def merge_rider_months(
    prior: DataFrame,
    prior_modes: DataFrame,
    delta: DataFrame,
    delta_modes: DataFrame,
    now: dt.datetime | str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """``merged_rider_months`` as two tables: the new summaries and mode counts."""
    merged = merged_rider_months(prior, prior_modes, delta, delta_modes, now)
    return merged.where("total_trips is not null").drop("modes"), merged.select(*RIDER_MONTH_KEY, F.inline("modes"))


def route_deltas(batch: DataFrame) -> DataFrame:
    """Aggregate a batch of new trips into per (route, hour) counts, ready to merge."""
    return route_hour_counts(batch)


def merge_route_hours(prior_hours: DataFrame, delta_hours: DataFrame) -> DataFrame:
    """Add batch per-hour counts to the prior per-hour state."""
    return (
        prior_hours.select("route_id", "hour", "trips", "revenue", "first_trip_date", "last_trip_date")
        .unionByName(delta_hours.select("route_id", "hour", "trips", "revenue", "first_trip_date", "last_trip_date"))
        .groupBy("route_id", "hour")
        .agg(
            F.sum("trips").cast("bigint").alias("trips"),
            F.sum("revenue").cast(TOTAL_TYPE).alias("revenue"),
            F.min("first_trip_date").alias("first_trip_date"),
            F.max("last_trip_date").alias("last_trip_date"),
        )
    )


def merge_route_totals(
    prior: DataFrame,
    prior_hours: DataFrame,
    delta_hours: DataFrame,
    now: dt.datetime | str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Merge batch per-hour counts into the route state.  Routes in the
    batch are recomputed from their merged hours with ``last_updated = now``;
    other routes keep their prior row.  Returns the new route state and
    per-hour counts."""
    hours = merge_route_hours(prior_hours, delta_hours)
    touched = delta_hours.select("route_id").distinct()
    recomputed = route_state_from_hours(hours.join(touched, "route_id", "left_semi"), now)
    kept = prior.select(*ROUTE_STATE_COLUMNS).join(touched, "route_id", "left_anti")
    return kept.unionByName(recomputed.select(*ROUTE_STATE_COLUMNS)), hours


def route_totals_upsert(
    trips: DataFrame,
    cutoff: dt.datetime | str | None = None,
    now: dt.datetime | str | None = None,
) -> DataFrame:
    """Route trip counts and revenue with trips loaded before ``cutoff`` as
    the prior state and the rest (NULL created_at included) as the new
    batch; only routes in the batch get ``last_updated = now``."""
    cut = as_timestamp(cutoff, default=DEFAULT_UPSERT_CUTOFF)
    before = F.col("created_at") < ts_lit(cut)
    prior_hours = route_hour_counts(trips.where(before))
    prior = route_state_from_hours(prior_hours, cut)
    delta = route_deltas(trips.where(~F.coalesce(before, F.lit(False))))
    state, _ = merge_route_totals(prior, prior_hours, delta, now)
    return state.select("route_id", "total_trips", "total_revenue", "last_updated")


def monthly_summary_upsert(
    trips: DataFrame,
    routes: DataFrame,
    modes: DataFrame,
    cutoff: dt.datetime | str | None = None,
    now: dt.datetime | str | None = None,
) -> DataFrame:
    """Rider-month totals with trips loaded before ``cutoff`` as the prior
    state and the rest (NULL created_at included) merged in as a batch."""
    cut = as_timestamp(cutoff, default=DEFAULT_UPSERT_CUTOFF)
    before = F.col("created_at") < ts_lit(cut)
    old = trips.where(before)
    new = trips.where(~F.coalesce(before, F.lit(False)))
    # one pass over the old trips gives both the prior totals and their mode counts
    prior_totals, prior_modes = rider_month_deltas(old, routes, modes)
    prior = summaries_from_parts(prior_totals, prior_modes, cut)
    delta, delta_modes = rider_month_deltas(new, routes, modes)
    summaries, _ = merge_rider_months(prior, prior_modes, delta, delta_modes, now)
    return summaries


# ---------------------------------------------------------------------------
# Retention


def retention_cutoff(as_of: dt.date | str | None = None, months_to_keep: int = 12) -> dt.date:
    """First day kept: ``as_of`` minus ``months_to_keep`` calendar months."""
    return months_before(as_date(as_of), months_to_keep)


def trips_retention(trips: DataFrame, as_of: dt.date | str | None = None, months_to_keep: int = 12) -> DataFrame:
    """Trip rows dated on or after the retention cutoff, copies included;
    future-dated trips stay."""
    return trips.where(F.col("trip_date") >= F.lit(retention_cutoff(as_of, months_to_keep)))


def removed_trip_count(trips: DataFrame, as_of: dt.date | str | None = None, months_to_keep: int = 12) -> DataFrame:
    """One row: the number of distinct trips dated before the retention cutoff."""
    old = trips.where(F.col("trip_date") < F.lit(retention_cutoff(as_of, months_to_keep)))
    return old.select("trip_id").distinct().agg(F.count(F.lit(1)).alias("rows_deleted"))


class RetainedTrips(NamedTuple):
    """The trip rows that stay, and the number of distinct trips that do not."""

    trips: DataFrame
    removed: int


def apply_trips_retention(trips: DataFrame, as_of: dt.date | str | None = None, months_to_keep: int = 12) -> RetainedTrips:
    """``trips_retention`` together with the count that the job reports."""
    removed = removed_trip_count(trips, as_of, months_to_keep).first()["rows_deleted"]
    return RetainedTrips(trips_retention(trips, as_of, months_to_keep), removed)


def summaries_retention(
    summaries: DataFrame, as_of: dt.date | str | None = None, months_to_keep: int = 12
) -> DataFrame:
    """Rider-month summaries whose month is not before the cutoff's month."""
    cut = retention_cutoff(as_of, months_to_keep)
    index = F.col("year") * 12 + F.col("month")
    return summaries.where(index >= F.lit(cut.year * 12 + cut.month))
