"""Journeys along routes and their fare quotes.

A journey is an ordered pair of different stops of one route.  Its fare
is the mode's base fare plus the per-mile charge on the part of the route
ridden, that part being the stops travelled over the route's stop span.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.joins import distinct_trips, join_small
from farebox.functions.measures import total
from farebox.operators.reports import route_modes
from farebox.operators.trends import known_route_tariffs

# Highest fare a journey can be quoted.
DEFAULT_FARE_CAP = Decimal("15.00")


def journey_legs(route_stops: DataFrame, routes: DataFrame, modes: DataFrame) -> DataFrame:
    """``journey_candidates`` plus ``stop_span``, the route's largest minus
    smallest stop number, which fare quotes divide by."""
    stops = route_stops.select("route_id", "station_id", "stop_order")
    tariffs = known_route_tariffs(routes, modes)
    span = stops.groupBy("route_id").agg((F.max("stop_order") - F.min("stop_order")).cast("int").alias("stop_span"))
    per_route = join_small(span, tariffs, "route_id", "inner")
    a = stops.select(
        "route_id", F.col("station_id").alias("start_station_id"), F.col("stop_order").alias("start_order")
    ).join(per_route, "route_id", "inner")
    b = stops.select("route_id", F.col("station_id").alias("end_station_id"), F.col("stop_order").alias("end_order"))
    pairs = a.join(b, "route_id").where(F.col("start_station_id") != F.col("end_station_id"))
    apart = F.abs(F.col("end_order") - F.col("start_order")).cast("int")
    return pairs.select(
        "route_id",
        "start_station_id",
        "end_station_id",
        apart.alias("stops_apart"),
        F.when(F.col("stop_span") != 0, apart.cast("double") / F.col("stop_span").cast("double")).alias("fraction"),
        "base_fare",
        "fare_per_mile",
        "distance_miles",
        "stop_span",
    )


def journey_candidates(route_stops: DataFrame, routes: DataFrame, modes: DataFrame) -> DataFrame:
    """Every ordered pair of different stations of each known-mode route,
    with stops apart, the fraction of the route's stop span ridden and the
    tariff inputs.  A route with k stops gives k(k - 1) journeys; the pairs
    are built per route by an equi-join on route_id, and the stop lists are
    bounded by the network, not by the trip volume."""
    return journey_legs(route_stops, routes, modes).drop("stop_span")


def fare_quote(journeys: DataFrame, cap: Decimal | str | float = DEFAULT_FARE_CAP) -> DataFrame:
    """Fare of each journey: the smaller of ``cap`` and base fare plus
    (stops apart / stop span) x fare per mile x route miles, computed in
    exact integer arithmetic and rounded half up to cents.  A NULL rate or
    length makes the charge NULL and the quote the cap; a zero-length
    route costs its base fare.  Journeys without ``stop_span`` recover it
    from stops apart and fraction."""
    cap_lit = F.lit(Decimal(str(cap))).cast("decimal(6,2)")
    if "stop_span" not in journeys.columns:
        recovered = F.when(F.col("fraction") > 0, F.round(F.col("stops_apart") / F.col("fraction")).cast("int"))
        journeys = journeys.withColumn("stop_span", recovered)
    # charge x span in units of 1/10000; exact because rate and miles carry two decimals each
    scaled = (F.col("stops_apart") * F.col("fare_per_mile") * F.col("distance_miles") * F.lit(10_000)).cast("bigint")
    parts = journeys.withColumn("_scaled", scaled).withColumn("_span", F.col("stop_span").cast("bigint"))
    cents = F.expr(
        "CASE WHEN _scaled = 0 THEN 0L WHEN _span != 0 THEN (2 * _scaled + 100 * _span) div (200 * _span) END"
    )
    charged = (F.col("base_fare") + cents.cast("decimal(18,0)") / F.lit(100)).cast("decimal(18,2)")
    quote = F.least(cap_lit, charged)
    return parts.select(
        "route_id", "start_station_id", "end_station_id", quote.cast("decimal(6,2)").alias("fare_quote")
    )


def fare_quote_gaps(
    trips: DataFrame,
    route_stops: DataFrame,
    routes: DataFrame,
    modes: DataFrame,
    cap: Decimal | str | float = DEFAULT_FARE_CAP,
) -> DataFrame:
    """Fares paid against the quoted fare of the same journey, per route,
    for revenue-protection review: trips whose start and end stations are
    both stops of their route are matched to that journey's quote.  The
    quote table is bounded by the network (k(k - 1) journeys per route of k
    stops), so Spark can broadcast it."""
    quotes = fare_quote(journey_legs(route_stops, routes, modes), cap)
    t = distinct_trips(trips, "route_id", "start_station_id", "end_station_id", "fare_paid")
    matched = join_small(t, quotes, ["route_id", "start_station_id", "end_station_id"], "inner")
    out = matched.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("quoted_trips"),
        total("fare_paid").alias("fare_sum"),
        total("fare_quote").alias("quote_sum"),
        F.count(F.when(F.col("fare_paid") < F.col("fare_quote"), True)).alias("underpaid_trips"),
        F.count(F.when(F.col("fare_paid") > F.col("fare_quote"), True)).alias("overpaid_trips"),
    )
    return out.select(
        "route_id",
        "quoted_trips",
        "fare_sum",
        "quote_sum",
        "underpaid_trips",
        "overpaid_trips",
        ((F.col("quote_sum") - F.col("fare_sum")).cast("double") / F.col("quoted_trips").cast("double")).alias(
            "avg_shortfall"
        ),
    )


def cheaper_mode_savings(
    trips: DataFrame,
    route_stops: DataFrame,
    routes: DataFrame,
    modes: DataFrame,
    cap: Decimal | str | float = DEFAULT_FARE_CAP,
) -> DataFrame:
    """What riders could have saved by taking a cheaper mode between the same stations.

    The alternatives are the quotes of active routes.  For each ordered
    pair of stations only the cheapest quotes of the two cheapest modes are
    kept (the lower mode_id first on ties): one of them is the best of all
    modes but the trip's own, so no trip meets more than one row.  Returns
    one row per rider, mode taken and mode that would have been cheaper,
    over the trips that would have saved."""
    route_mode = route_modes(routes.select("route_id", "mode_id", "status"), modes).select("route_id", "mode_id", "mode_name", "status")
    quotes = fare_quote(journey_legs(route_stops, routes, modes), cap)
    stations = ["start_station_id", "end_station_id"]
    active = quotes.join(route_mode.where("status = 'active'"), "route_id")
    by_mode = active.groupBy(*stations, "mode_id", "mode_name").agg(F.min("fare_quote").alias("quote"))
    order = Window.partitionBy(*stations).orderBy("quote", "mode_id")
    ranked = by_mode.withColumn("rank", F.row_number().over(order)).where("rank <= 2")
    offer = F.struct("mode_id", "mode_name", "quote")
    best = ranked.groupBy(*stations).agg(F.max(F.when(F.col("rank") == 1, offer)).alias("first"), F.max(F.when(F.col("rank") == 2, offer)).alias("second"))

    taken = distinct_trips(trips, "user_id", "route_id", *stations, "fare_paid")
    taken = join_small(taken, route_mode.drop("status"), "route_id")
    offered = join_small(taken, best, stations).withColumn("offer", F.when(F.col("first.mode_id") != F.col("mode_id"), F.col("first")).otherwise(F.col("second")))
    saving = offered.where(F.col("fare_paid") > F.col("offer.quote"))
    out = saving.groupBy("user_id", "mode_id", "mode_name", F.col("offer.mode_id").alias("cheaper_mode_id"), F.col("offer.mode_name").alias("cheaper_mode")).agg(
        F.count(F.lit(1)).alias("trips"), total("fare_paid").alias("paid"), total("offer.quote").alias("quoted")
    )
    return out.select(
        "user_id", "mode_id", "cheaper_mode_id", "mode_name", "cheaper_mode", "trips", "paid", "quoted", (F.col("paid") - F.col("quoted")).cast("decimal(18,2)").alias("saving")
    )
