"""Boundary cases on small rows built here, including odd rows: ties,
NULLs, rounding, calendar edges and incremental merges."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farebox.functions.calendar import months_before
from farebox.operators import journeys, reports, summaries, trends
from farebox.sources.schemas import TRANSIT_ROUTES, TRAVEL_MODES, TRIPS

D = Decimal


def _trip(tid, user, route, day, hour, fare, dist=None, status="completed", created=None, start_station=None):
    start = dt.datetime.combine(day, dt.time(hour, 0, 0))
    return (tid, user, route, start_station, None, day, start, None, D(fare), "card", status,
            None if dist is None else D(dist), created or start)


@pytest.fixture()
def net(spark):
    modes = spark.createDataFrame(
        [(1, "Bus", D("2.25"), D("0.15"), None), (2, "Ferry", D("6.00"), None, None), (3, "Tram", D("2.50"), D("0.12"), None)],
        TRAVEL_MODES,
    )
    routes = spark.createDataFrame(
        [
            (10, "Red", 1, "a", "b", D("10.00"), 30, "active"),
            (11, "Red", 2, "a", "b", D("5.00"), None, "active"),
            (12, "Blue", None, "a", "b", None, 20, None),
            (13, "Green", 3, "a", "b", D("0.00"), 15, "Active "),
        ],
        TRANSIT_ROUTES,
    )
    return modes, routes


def test_favourite_route_ties_go_to_lowest_route_id(spark, net):
    _, routes = net
    day = dt.date(2024, 11, 3)
    trips = spark.createDataFrame(
        [_trip(1, 5, 11, day, 8, "1.00"), _trip(2, 5, 10, day, 9, "1.00"), _trip(2, 5, 10, day, 9, "1.00"),
         _trip(3, 5, 99, day, 9, "1.00"), _trip(4, 5, 99, day, 9, "1.00")],
        TRIPS,
    )
    fav = reports.favorite_route(trips, routes).collect()
    assert [(r.user_id, r.favorite_route_id, r.favorite_route, r.trip_count) for r in fav] == [(5, 10, "Red", 1)]
    life = reports.lifetime_stats(trips).collect()[0]
    assert (life.total_trips, life.total_spending) == (4, D("4.00"))


def test_most_used_mode_ties_and_unknown_modes(spark, net):
    modes, routes = net
    day = dt.date(2024, 1, 31)
    trips = spark.createDataFrame(
        [_trip(1, 7, 10, day, 8, "2.00"), _trip(2, 7, 11, day, 8, "3.00"), _trip(3, 7, 12, day, 8, "4.00"),
         _trip(4, 8, 12, day, 8, "1.00", dist="1.50")],
        TRIPS,
    )
    built = {r.user_id: r for r in summaries.monthly_summary_build(trips, routes, modes).collect()}
    assert built[7].most_used_mode == "Bus"  # Bus and Ferry tie; Bus sorts first
    assert built[7].total_distance == D("0.00")  # NULL distance adds 0
    assert built[7].avg_trip_cost == D("3.00")
    assert built[8].most_used_mode is None  # route without a mode
    assert built[8].total_distance == D("1.50")


def test_average_cost_rounds_half_up(spark, net):
    modes, routes = net
    day = dt.date(2024, 5, 1)
    rows = [_trip(1, 1, 10, day, 8, "0.01"), _trip(2, 1, 10, day, 9, "0.00"),
            _trip(3, 2, 10, day, 8, "10.00"), _trip(4, 2, 10, day, 8, "0.00"), _trip(5, 2, 10, day, 8, "0.00")]
    built = {r.user_id: r.avg_trip_cost for r in summaries.monthly_summary_build(
        spark.createDataFrame(rows, TRIPS), routes, modes).collect()}
    assert built == {1: D("0.01"), 2: D("3.33")}


def test_rush_periods_and_weekdays(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 11, 10), h) for h in (6, 7, 9, 10, 16, 17, 19, 20)] + [(dt.date(2024, 11, 11), 8)],
        "trip_date date, hour int",
    )
    from farebox.functions.calendar import day_name, day_type, time_period, weekday

    rows = df.select(
        weekday(F.col("trip_date")).alias("d"), day_name(weekday(F.col("trip_date"))).alias("n"),
        day_type(weekday(F.col("trip_date"))).alias("t"), time_period(F.col("hour")).alias("p"), "hour",
    ).collect()
    assert {(r.d, r.n, r.t) for r in rows} == {(0, "Sunday", "Weekend"), (1, "Monday", "Weekday")}
    periods = {r.hour: r.p for r in rows}
    assert periods == {6: "Off Peak", 7: "Morning Rush", 9: "Morning Rush", 10: "Off Peak", 16: "Off Peak",
                       17: "Evening Rush", 19: "Evening Rush", 20: "Off Peak", 8: "Morning Rush"}


def test_trailing_window_clamps_month_end():
    assert months_before(dt.date(2024, 8, 31), 6) == dt.date(2024, 2, 29)
    assert months_before(dt.date(2024, 11, 15), 12) == dt.date(2023, 11, 15)
    assert months_before(dt.date(2025, 3, 31), 1) == dt.date(2025, 2, 28)


def test_peak_usage_keeps_future_and_boundary_day(spark):
    as_of = dt.date(2024, 11, 15)
    rows = [_trip(1, 1, 10, dt.date(2024, 5, 15), 8, "1.00"), _trip(2, 1, 10, dt.date(2024, 5, 14), 8, "1.00"),
            _trip(3, 1, 10, dt.date(2025, 1, 5), 8, "1.00")]
    out = reports.peak_usage(spark.createDataFrame(rows, TRIPS), as_of).collect()
    assert sum(r.trip_count for r in out) == 2


def test_route_optimization_unused_route_and_zero_length(spark, net):
    modes, routes = net
    day = dt.date(2024, 1, 1)
    trips = spark.createDataFrame([_trip(i, 1, 13, day, 8, "2.00") for i in range(1, 4)], TRIPS)
    out = {r.route_id: r for r in reports.route_optimization(routes, modes, summaries.route_summary_build(trips)).collect()}
    assert set(out) == {10, 11, 13}  # route 12 has no mode
    assert out[10].total_trips is None and out[10].usage_category == "Low Usage"
    assert out[13].revenue_per_mile is None and out[13].avg_revenue_per_trip == pytest.approx(2.0)


def test_user_segmentation_riders_without_trips(spark, net):
    _, routes = net
    riders = spark.createDataFrame(
        [(1, "ann", "a@x", None, dt.date(2024, 1, 1), None, "card", "active"),
         (2, "bob", "b@x", None, dt.date(2024, 1, 1), None, None, None)],
        "user_id bigint, username string, email string, phone string, registration_date date, "
        "date_of_birth date, preferred_payment_method string, status string",
    )
    day = dt.date(2024, 1, 1)
    trips = spark.createDataFrame([_trip(i, 1, 10, day, 8, "1.00") for i in range(1, 13)] + [_trip(99, 3, 10, day, 8, "1.00")], TRIPS)
    out = {r.user_id: r for r in reports.user_segmentation(riders, trips, routes).collect()}
    assert set(out) == {1, 2}
    assert out[1].user_segment == "Occasional User" and out[1].modes_used == 1
    assert (out[2].total_trips, out[2].total_spent, out[2].avg_trip_cost, out[2].modes_used) == (0, None, None, 0)
    assert out[2].user_segment == "Light User"


def test_fare_quote_cap_null_rate_and_rounding(spark, net):
    modes, routes = net
    stops = spark.createDataFrame(
        [(10, 100, 1), (10, 101, 2), (10, 102, 4), (11, 100, 1), (11, 103, 2), (13, 100, 1), (13, 104, 3)],
        "route_id bigint, station_id bigint, stop_order int",
    )
    legs = journeys.journey_legs(stops, routes, modes)
    quotes = {(r.route_id, r.start_station_id, r.end_station_id): r.fare_quote for r in journeys.fare_quote(legs).collect()}
    # route 10: base 2.25 + (1/3) * 0.15 * 10.00 = 2.75; two stops apart = 3.25; three = 3.75
    assert quotes[(10, 100, 101)] == D("2.75")
    assert quotes[(10, 101, 102)] == D("3.25")
    assert quotes[(10, 102, 100)] == D("3.75")
    assert quotes[(11, 100, 103)] == D("15.00")  # flat-fare mode with NULL rate takes the cap
    assert quotes[(13, 100, 104)] == D("2.50")  # zero-length route costs its base fare
    assert len(quotes) == 3 * 2 + 2 + 2
    # the same quotes without the span column
    again = {(r.route_id, r.start_station_id, r.end_station_id): r.fare_quote
             for r in journeys.fare_quote(journeys.journey_candidates(stops, routes, modes)).collect()}
    assert again == quotes


def test_incremental_merge_equals_full_build(spark, net, sf001):
    from farebox.sources.tables import read_tables

    t = read_tables(spark, sf001)
    trips = t.trips
    for cutoff in ("2023-06-01 00:00:00", "2024-11-01 00:00:00"):
        merged = summaries.monthly_summary_upsert(trips, t.transit_routes, t.travel_modes, cutoff=cutoff).drop("last_updated")
        full = summaries.monthly_summary_build(trips, t.transit_routes, t.travel_modes).drop("last_updated")
        assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0
        routes = summaries.route_totals_upsert(trips, cutoff=cutoff).drop("last_updated")
        full_routes = summaries.route_summary_build(trips).select("route_id", "total_trips", "total_revenue")
        assert routes.exceptAll(full_routes).count() == 0 and full_routes.exceptAll(routes).count() == 0


def test_retention_is_idempotent(spark, sf0001):
    from farebox.sources.tables import read_tables

    trips = read_tables(spark, sf0001).trips
    kept = summaries.trips_retention(trips)
    assert summaries.removed_trip_count(kept).first()[0] == 0
    assert summaries.trips_retention(kept).count() == kept.count()


def test_station_boardings_same_station_trip(spark):
    day = dt.date(2024, 2, 2)
    row = list(_trip(1, 1, 10, day, 8, "1.00", start_station=5))
    row[4] = 5
    stations = spark.createDataFrame([(5, "Central", None, None, None, "Metro", None, None)],
                                     "station_id bigint, station_name string, latitude decimal(10,8), "
                                     "longitude decimal(11,8), address string, city string, state string, zip_code string")
    out = trends.station_boardings(spark.createDataFrame([tuple(row)], TRIPS), stations).collect()
    assert [(r.station_id, r.boardings, r.alightings, r.station_name) for r in out] == [(5, 1, 1, "Central")]


def test_defaults_fill_only_absent_columns(spark):
    from farebox.operators.defaults import apply_defaults

    rows = spark.createDataFrame([(1, 2, 3, D("2.50"), None)], "trip_id bigint, user_id bigint, route_id bigint, "
                                 "fare_paid decimal(6,2), payment_method string")
    out = apply_defaults(rows, "trips", now="2024-11-15 08:30:00").collect()[0]
    assert out.payment_method is None  # present and NULL stays NULL
    assert out.trip_status == "completed"
    assert out.trip_date == dt.date(2024, 11, 15)
    assert out.start_time == dt.datetime(2024, 11, 15, 8, 30) == out.created_at
    assert out.end_time is None and out.distance_traveled is None
    assert list(out.asDict()) == TRIPS.fieldNames()


def test_transfer_hubs_pairs_consecutive_trips_of_a_day(spark):
    def leg(tid, user, route, start_st, end_st, start, minutes):
        begin = dt.datetime.fromisoformat(start)
        return (tid, user, route, start_st, end_st, begin.date(), begin, begin + dt.timedelta(minutes=minutes),
                D("2.00"), "card", "completed", None, begin)

    rows = [
        leg(1, 1, 10, 100, 200, "2024-03-04 08:00:00", 20),  # ends 08:20 at 200
        leg(2, 1, 11, 200, 300, "2024-03-04 09:20:00", 10),  # 60 minutes later, new route: transfer at 200
        leg(3, 1, 11, 300, 400, "2024-03-04 09:40:00", 10),  # same route: not a transfer
        leg(4, 2, 10, 100, 200, "2024-03-04 08:00:00", 20),
        leg(5, 2, 12, 200, 300, "2024-03-04 09:21:00", 10),  # 61 minutes: too late
        leg(6, 3, 10, 100, 200, "2024-03-04 23:30:00", 20),
        leg(7, 3, 12, 200, 300, "2024-03-05 00:00:00", 10),  # next day: not paired
        leg(8, 4, 10, 100, 200, "2024-03-04 08:00:00", 20),
        leg(9, 4, 12, 250, 300, "2024-03-04 08:30:00", 10),  # other station
    ]
    stations = spark.createDataFrame([(200, "Hub", None, None, None, "Metro", None, None)],
                                     "station_id bigint, station_name string, latitude decimal(10,8), "
                                     "longitude decimal(11,8), address string, city string, state string, zip_code string")
    out = trends.transfer_hubs(spark.createDataFrame(rows, TRIPS), stations).collect()
    assert [(r.station_id, r.station_name, r.transfers, r.riders, r.route_pairs) for r in out] == [(200, "Hub", 1, 1, 1)]
