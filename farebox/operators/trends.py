"""Further analyses of ridership: trends by mode, payment and status,
station and route breakdowns, rider cohorts, fare distributions and
data-freshness reports.

The same rules as the reporting views apply: repeated trip rows count once
and trip_status is ignored unless a report groups by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.calendar import month_start
from farebox.functions.joins import distinct_trips, join_small
from farebox.functions.measures import ratio, total
from farebox.operators.reports import route_modes, trips_with_mode

PERCENTILE_ACCURACY = 10_000


def approx_monthly_unique_riders(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact trips and HyperLogLog++ distinct riders per calendar month."""
    t = distinct_trips(trips, "trip_date", "user_id")
    return t.groupBy(month_start(F.col("trip_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct("user_id", rsd).alias("approx_riders"),
    )


def fare_percentiles_by_mode(
    trips: DataFrame, routes: DataFrame, modes: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Median, 90th and 99th percentile fare per mode from mergeable
    quantile sketches (rank error at most 1/accuracy of the mode's trips);
    each value is one of the mode's fares."""
    t = trips_with_mode(trips, routes, modes, "fare_paid")
    out = t.groupBy("mode_id", "mode_name").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("fare_paid", [0.5, 0.9, 0.99], accuracy).alias("p"),
    )
    return out.select(
        "mode_name",
        "trips",
        F.col("p")[0].cast("decimal(6,2)").alias("p50"),
        F.col("p")[1].cast("decimal(6,2)").alias("p90"),
        F.col("p")[2].cast("decimal(6,2)").alias("p99"),
    )


def mode_monthly_trends(trips: DataFrame, routes: DataFrame, modes: DataFrame) -> DataFrame:
    """Trips, revenue, average fare and riders per mode and month."""
    t = trips_with_mode(trips, routes, modes, "trip_date", "fare_paid", "user_id")
    out = t.groupBy("mode_id", "mode_name", month_start(F.col("trip_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        total("fare_paid").alias("revenue"),
        F.count_distinct("user_id").alias("riders"),
    )
    return out.select(
        "mode_name", "month", "trips", "revenue", ratio(F.col("revenue"), F.col("trips")).alias("avg_fare"), "riders"
    )


def trip_status_summary(trips: DataFrame) -> DataFrame:
    """Trips and revenue per month and trip_status as stored (NULL is its own group)."""
    t = distinct_trips(trips, "trip_date", "trip_status", "fare_paid")
    return t.groupBy(month_start(F.col("trip_date")).alias("month"), "trip_status").agg(
        F.count(F.lit(1)).alias("trips"), total("fare_paid").alias("revenue")
    )


def late_trip_report(trips: DataFrame) -> DataFrame:
    """How late trips reached the store, per trip month.  Lateness is the
    number of days from trip_date to the date of created_at."""
    t = distinct_trips(trips, "trip_date", "created_at")
    lateness = F.datediff(F.to_date("created_at"), F.col("trip_date"))
    return (
        t.withColumn("_late", lateness)
        .groupBy(month_start(F.col("trip_date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count(F.when(F.col("_late") > 1, True)).alias("late_trips"),
            F.max("_late").cast("int").alias("max_lateness_days"),
            F.count(F.when(F.col("_late") < 0, True)).alias("early_trips"),
        )
    )


def trip_date_mismatch(trips: DataFrame) -> DataFrame:
    """Trips whose trip_date differs from the calendar date of start_time."""
    t = distinct_trips(trips, "trip_date", "start_time")
    diff = F.datediff(F.col("trip_date"), F.to_date("start_time"))
    return t.where(diff != 0).select("trip_id", "trip_date", "start_time", diff.cast("int").alias("day_difference"))


def route_stop_lists(route_stops: DataFrame) -> DataFrame:
    """Stations of each route in stop order, with first and last stop and
    a flag for stop numbers that are not exactly 1 to the number of stops."""
    stop = F.struct(F.col("stop_order").alias("o"), F.col("station_id").alias("s"))
    out = route_stops.groupBy("route_id").agg(
        F.sort_array(F.collect_list(stop)).alias("_stops"),
        F.count(F.lit(1)).cast("int").alias("stops"),
        F.min(stop).alias("_first"),
        F.max(stop).alias("_last"),
        F.count_distinct("stop_order").alias("_orders"),
    )
    gap = ~((F.col("_first.o") == 1) & (F.col("_last.o") == F.col("stops")) & (F.col("_orders") == F.col("stops")))
    return out.select(
        "route_id",
        F.transform("_stops", lambda x: x["s"]).alias("station_ids"),
        "stops",
        F.col("_first.s").alias("first_station_id"),
        F.col("_last.s").alias("last_station_id"),
        gap.alias("has_gap"),
    )


def top_spenders_monthly(summaries: DataFrame, k: int = 10) -> DataFrame:
    """The k rider-months with the highest spend in each month, ties to the
    lower user_id.  The rank filter lets Spark keep only k rows per month
    and task before the shuffle."""
    w = Window.partitionBy("year", "month").orderBy(F.desc("total_spent"), "user_id")
    ranked = summaries.select("year", "month", "user_id", "total_spent", "total_trips").withColumn(
        "rank", F.row_number().over(w)
    )
    return ranked.where(F.col("rank") <= k).select(
        "year", "month", F.col("rank").cast("int").alias("rank"), "user_id", "total_spent", "total_trips"
    )


def riders_without_trips(riders: DataFrame, trips: DataFrame) -> DataFrame:
    """Registered riders whose user_id occurs in no trip."""
    active = trips.select("user_id").distinct()
    return riders.select("user_id", "username", "registration_date", "status").join(active, "user_id", "left_anti")


def mode_cost_per_mile(trips: DataFrame, routes: DataFrame, modes: DataFrame) -> DataFrame:
    """Fare per mile travelled by mode, over trips with a positive distance."""
    t = trips_with_mode(trips, routes, modes, "fare_paid", "distance_traveled")
    t = t.where(F.col("distance_traveled") > 0)
    out = t.groupBy("mode_id", "mode_name").agg(
        F.count(F.lit(1)).alias("measured_trips"),
        total("fare_paid").alias("fare_sum"),
        total("distance_traveled").alias("distance_sum"),
    )
    return out.select(
        "mode_name",
        "measured_trips",
        "fare_sum",
        "distance_sum",
        ratio(F.col("fare_sum"), F.col("distance_sum")).alias("cost_per_mile"),
    )


def route_duration_gap(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Mean measured trip minutes per route against its scheduled duration,
    over trips with an end_time not before start_time."""
    t = distinct_trips(trips, "route_id", "start_time", "end_time")
    t = t.where(F.col("end_time").isNotNull() & (F.col("end_time") >= F.col("start_time")))
    micros = F.timestamp_diff("MICROSECOND", F.col("start_time"), F.col("end_time"))
    agg = t.groupBy("route_id").agg(F.count(F.lit(1)).alias("measured_trips"), F.sum(micros).alias("_us"))
    agg = join_small(agg, routes.select("route_id", "estimated_duration_minutes"), "route_id", "inner")
    avg_minutes = F.col("_us").cast("double") / F.col("measured_trips").cast("double") / F.lit(60_000_000.0)
    return agg.select(
        "route_id",
        "measured_trips",
        avg_minutes.alias("avg_minutes"),
        "estimated_duration_minutes",
        (avg_minutes - F.col("estimated_duration_minutes").cast("double")).alias("gap_minutes"),
    )


def route_hour_heatmap(trips: DataFrame) -> DataFrame:
    """Trips, revenue and riders per route and start hour."""
    t = distinct_trips(trips, "route_id", "start_time", "fare_paid", "user_id")
    return t.groupBy("route_id", F.hour("start_time").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        total("fare_paid").alias("revenue"),
        F.count_distinct("user_id").alias("riders"),
    )


def segment_distribution(segments: DataFrame) -> DataFrame:
    """Riders, trips, spend and rider share per usage segment."""
    out = segments.groupBy("user_segment").agg(
        F.count(F.lit(1)).alias("riders"),
        F.sum("total_trips").cast("bigint").alias("total_trips"),
        total("total_spent").alias("total_spent"),
    )
    everyone = F.sum("riders").over(Window.partitionBy())
    return out.select(
        "user_segment", "riders", "total_trips", "total_spent", (F.col("riders") / everyone).alias("share")
    )


def top_routes(trips: DataFrame, routes: DataFrame, modes: DataFrame, k: int = 10) -> DataFrame:
    """The k known routes with the most trips (ties to the lower route_id),
    with mode name, trips and revenue."""
    t = distinct_trips(trips, "route_id", "fare_paid")
    per_route = t.groupBy("route_id").agg(F.count(F.lit(1)).alias("total_trips"), total("fare_paid").alias("total_revenue"))
    named = routes.select("route_id", "route_name", "mode_id").join(
        modes.select("mode_id", "mode_name"), "mode_id", "left"
    )
    ranked = join_small(per_route, named, "route_id", "inner").orderBy(F.desc("total_trips"), "route_id").limit(k)
    w = Window.orderBy(F.desc("total_trips"), "route_id")
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "route_id",
        "route_name",
        "mode_name",
        "total_trips",
        "total_revenue",
    )


def normalized_payment_method(col) -> F.Column:
    """Payment method trimmed and lower-cased; NULL and blank become 'unknown'."""
    cleaned = F.lower(F.trim(col))
    return F.when(cleaned.isNull() | (cleaned == ""), F.lit("unknown")).otherwise(cleaned)


def payment_method_trends(trips: DataFrame) -> DataFrame:
    """Trips, revenue and riders per month and normalized payment method."""
    t = distinct_trips(trips, "trip_date", "payment_method", "fare_paid", "user_id")
    return t.groupBy(
        month_start(F.col("trip_date")).alias("month"),
        normalized_payment_method(F.col("payment_method")).alias("payment_method"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        total("fare_paid").alias("revenue"),
        F.count_distinct("user_id").alias("riders"),
    )


def rush_period_summary(master: DataFrame) -> DataFrame:
    """Trips, revenue, riders and distance by day type and rush period,
    over the rows of ``trip_master``."""
    out = master.groupBy("day_type", "time_period").agg(
        F.count(F.lit(1)).alias("trips"),
        total("fare_paid").alias("revenue"),
        F.count_distinct("user_id").alias("riders"),
        F.sum("distance_traveled").alias("_d"),
        F.count("distance_traveled").alias("_dn"),
    )
    return out.select(
        "day_type",
        "time_period",
        "trips",
        "revenue",
        ratio(F.col("revenue"), F.col("trips")).alias("avg_fare"),
        "riders",
        ratio(F.col("_d"), F.col("_dn")).alias("avg_distance"),
    )


def station_pair_flows(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Origin-destination matrix over trips with both stations present."""
    t = distinct_trips(trips, "start_station_id", "end_station_id", "user_id", "fare_paid", "distance_traveled")
    t = t.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
    out = t.groupBy("start_station_id", "end_station_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct("user_id").alias("riders"),
        total("fare_paid").alias("revenue"),
        F.sum("distance_traveled").alias("_d"),
        F.count("distance_traveled").alias("_dn"),
    )
    names = stations.select("station_id", "station_name")
    out = join_small(
        out,
        names.select(F.col("station_id").alias("start_station_id"), F.col("station_name").alias("start_station")),
        "start_station_id",
        "left",
    )
    out = join_small(
        out,
        names.select(F.col("station_id").alias("end_station_id"), F.col("station_name").alias("end_station")),
        "end_station_id",
        "left",
    )
    return out.select(
        "start_station_id",
        "end_station_id",
        "start_station",
        "end_station",
        "trips",
        "riders",
        "revenue",
        ratio(F.col("_d"), F.col("_dn")).alias("avg_distance"),
    )


def station_boardings(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Monthly boardings and alightings per station; each trip adds one
    boarding at its start and one alighting at its end station."""
    t = distinct_trips(trips, "trip_date", "start_station_id", "end_station_id")
    month = month_start(F.col("trip_date")).alias("month")
    events = t.select(
        month,
        F.explode(
            F.array(
                F.struct(F.col("start_station_id").alias("station_id"), F.lit(1).alias("b"), F.lit(0).alias("a")),
                F.struct(F.col("end_station_id").alias("station_id"), F.lit(0).alias("b"), F.lit(1).alias("a")),
            )
        ).alias("e"),
    ).where(F.col("e.station_id").isNotNull())
    out = events.groupBy(F.col("e.station_id").alias("station_id"), "month").agg(
        F.sum("e.b").cast("bigint").alias("boardings"), F.sum("e.a").cast("bigint").alias("alightings")
    )
    out = join_small(out, stations.select("station_id", "station_name", "city"), "station_id", "left")
    return out.select("station_id", "month", "station_name", "city", "boardings", "alightings")


def route_daily_trips(trips: DataFrame) -> DataFrame:
    """Trips, revenue and riders per route and trip date."""
    t = distinct_trips(trips, "route_id", "trip_date", "fare_paid", "user_id")
    return t.groupBy("route_id", "trip_date").agg(
        F.count(F.lit(1)).alias("trips"),
        total("fare_paid").alias("revenue"),
        F.count_distinct("user_id").alias("riders"),
    )


def rider_retention_cohorts(trips: DataFrame) -> DataFrame:
    """Riders grouped by the month of their first trip; for each later
    month, how many of them rode again and what share that is."""
    active = trips.select("user_id", month_start(F.col("trip_date")).alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("user_id"))
    active = active.withColumn("cohort_month", first)
    since = F.months_between(F.col("month"), F.col("cohort_month")).cast("int")
    counts = active.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_riders")
    )
    sizes = counts.where(F.col("months_since") == 0).select("cohort_month", F.col("active_riders").alias("cohort_size"))
    out = counts.join(sizes, "cohort_month", "inner")
    return out.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_riders",
        (F.col("active_riders") / F.col("cohort_size")).alias("retention"),
    )


def known_route_tariffs(routes: DataFrame, modes: DataFrame) -> DataFrame:
    """Routes of a known mode with their tariff and length."""
    return route_modes(routes.select("route_id", "mode_id", "distance_miles"), modes).select(
        "route_id", "base_fare", "fare_per_mile", "distance_miles"
    )


def mode_share_monthly(trips: DataFrame, routes: DataFrame, modes: DataFrame) -> DataFrame:
    """Each mode's share of the month's trips on known-mode routes, for
    tracking shifts between modes over time."""
    t = trips_with_mode(trips, routes, modes, "trip_date")
    counts = t.groupBy(month_start(F.col("trip_date")).alias("month"), "mode_id", "mode_name").agg(
        F.count(F.lit(1)).alias("trips")
    )
    month_total = F.sum("trips").over(Window.partitionBy("month"))
    return counts.select(
        "month", "mode_name", "trips", month_total.alias("month_trips"), (F.col("trips") / month_total).alias("share")
    )


def transfer_hubs(trips: DataFrame, stations: DataFrame, max_gap_minutes: int = 60) -> DataFrame:
    """Stations where riders change routes: a transfer is a rider's next
    trip on the same trip date that starts at the station where the
    previous trip ended, on a different route, within ``max_gap_minutes``
    after that trip's end (and not before it).  Trips are paired with their
    successor inside each (rider, day), so one rider's whole history is
    never gathered in one task.  One row per station with transfers."""
    t = distinct_trips(trips, "user_id", "route_id", "start_station_id", "end_station_id", "trip_date", "start_time", "end_time")
    day = Window.partitionBy("user_id", "trip_date").orderBy("start_time", "trip_id")
    paired = t.select(
        "user_id",
        "route_id",
        "end_station_id",
        "end_time",
        F.lead("route_id").over(day).alias("next_route_id"),
        F.lead("start_station_id").over(day).alias("next_start_station_id"),
        F.lead("start_time").over(day).alias("next_start_time"),
    )
    gap = F.timestamp_diff("SECOND", F.col("end_time"), F.col("next_start_time"))
    transfers = paired.where(
        (F.col("next_start_station_id") == F.col("end_station_id"))
        & (F.col("next_route_id") != F.col("route_id"))
        & gap.between(0, max_gap_minutes * 60)
    )
    out = transfers.groupBy(F.col("end_station_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("transfers"),
        F.count_distinct("user_id").alias("riders"),
        F.count_distinct("route_id", "next_route_id").alias("route_pairs"),
    )
    out = join_small(out, stations.select("station_id", "station_name", "city"), "station_id", "left")
    return out.select("station_id", "station_name", "city", "transfers", "riders", "route_pairs")
