"""Stations, segments, accounts, forecasts and savings against brute force; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from farebox.functions.groups import linked_groups
from farebox.operators.accounts import duplicate_accounts
from farebox.operators.forecast import route_demand_forecast
from farebox.operators.journeys import cheaper_mode_savings, fare_quote, journey_legs
from farebox.operators.network import EARTH_RADIUS_M, nearby_stations, route_segment_loads
from farebox.sources.tables import read_tables


def metres(a, b) -> float:
    """Great-circle distance by the vectors' angle."""
    x, y = ([math.cos(la) * math.cos(lo), math.cos(la) * math.sin(lo), math.sin(la)] for la, lo in (map(math.radians, p) for p in (a, b)))
    cross = [x[1] * y[2] - x[2] * y[1], x[2] * y[0] - x[0] * y[2], x[0] * y[1] - x[1] * y[0]]
    return EARTH_RADIUS_M * math.atan2(math.hypot(*cross), sum(p * q for p, q in zip(x, y)))


def test_nearby_stations_at_the_poles_and_the_180th_meridian(spark):
    rng = random.Random(2)
    centres = [(0, 180), (0, -180), (89.999, 10), (-89.999, -100), (40.7, -74), (65, 179.999)]
    places = {k: (min(max(la + rng.uniform(-0.01, 0.01), -90.0), 90.0), (lo + rng.uniform(-0.02, 0.02) + 180) % 360 - 180) for k, (la, lo) in enumerate(centres * 25)}
    places[900], places[901] = places[0], (90.0, 0.0)
    rows = [(k, *p) for k, p in places.items()] + [(902, None, 5.0), (903, 5.0, None)]
    stops = [(1, 0), (1, 900), (1, 0), (2, 1)]
    got = nearby_stations(spark.createDataFrame(rows, "station_id long, latitude double, longitude double"), spark.createDataFrame(stops, "route_id long, station_id long"))
    got = {(r["station_id"], r["nearby_station_id"]): r for r in got.collect()}
    want = {(a, b): metres(p, q) for a, p in places.items() for b, q in places.items() if a != b and metres(p, q) <= 1000}
    assert got.keys() == want.keys() and len(want) > 300
    assert all(abs(got[pair]["distance_m"] - far) < 0.01 and got[pair]["distance_m"] == got[pair[::-1]]["distance_m"] for pair, far in want.items())
    assert {pair for pair, r in got.items() if r["same_route"]} == {(0, 900), (900, 0)}
    assert nearby_stations(spark.createDataFrame(rows, "station_id long, latitude double, longitude double"), spark.createDataFrame(stops, "route_id long, station_id long"), 0).count() == 2


def test_segment_loads_equal_counting_every_segment(spark):
    rng = random.Random(4)
    stops = [(route, station, order) for route in (1, 2, 3) for order, station in zip((1, 2, 4, 4, 7), rng.sample(range(20), 5))]
    trips = [(k, rng.choice((1, 2, 9)), *(rng.choice([None, *range(20)]) for _ in range(2)), dt.datetime(2024, 5, 1, rng.choice((7, 8, 18)))) for k in range(3000)]
    got = route_segment_loads(
        spark.createDataFrame(trips * 2, "trip_id long, route_id long, start_station_id long, end_station_id long, start_time timestamp_ntz"),
        spark.createDataFrame(stops * 2, "route_id long, station_id long, stop_order int"),
    )
    loads, want = Counter(), set()
    lines = {route: [s for _, s in sorted((o, s) for r, s, o in stops if r == route)] for route in (1, 2, 3)}
    for _, route, a, b, start in trips:
        line = lines.get(route, [])
        if a in line and b in line and a != b:
            step = 1 if line.index(a) < line.index(b) else -1
            for k in range(line.index(a), line.index(b), step):
                loads[route, line[k], line[k + step], start.hour] += 1
    for route, line in lines.items():
        for a, b in [*zip(line, line[1:]), *zip(line[1:], line)]:
            hours = {h: loads[route, a, b, h] for h in (7, 8, 18) if loads[route, a, b, h]}
            peak = min(hours, key=lambda h: (-hours[h], h), default=None)
            want.add((route, a, b, sum(hours.values()), peak, hours.get(peak, 0)))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(want) == 24 and set(rows) == want


def test_a_long_chain_is_one_group(spark):
    order = list(range(1000))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame([*zip(order, order[1:]), (2000, 2001), (3000, 3000)], "item long, other long")
    got = {r["item"]: r["group_id"] for r in linked_groups(links).collect()}
    assert got == {k: 0 for k in range(1000)} | {2000: 2000, 2001: 2000, 3000: 3000}
    assert linked_groups(links.limit(0)).count() == 0


def test_duplicate_accounts(spark):
    riders = [
        (5, " Ann@x.org", "ann"), (3, "ann@X.ORG ", "straße"), (9, "other@x.org", "STRASSE"), (1, "b@x.org", "  "), (2, "c@x.org", " "), (4, "", "d"), (6, None, None), (7, "d", "e"),
    ]
    trips = [(1, 9), (1, 9), (2, 9), (3, 1)]
    got = duplicate_accounts(spark.createDataFrame(riders, "user_id long, email string, username string"), spark.createDataFrame(trips, "trip_id long, user_id long"))
    assert sorted(map(tuple, got.collect())) == [(3, 3, 3, 0), (5, 3, 3, 0), (9, 3, 3, 2)]


@pytest.mark.parametrize("as_of", ["2024-10-18", "2024-03-01", "2023-09-10"])
def test_forecast_beats_the_weekday_mean_and_ignores_later_trips(spark, sf001, as_of):
    trips = read_tables(spark, sf001).trips
    day = dt.date.fromisoformat(as_of)
    got = {(r["route_id"], r["day"]): r["expected_trips"] for r in route_demand_forecast(trips, as_of).collect()}
    assert got == {(r["route_id"], r["day"]): r["expected_trips"] for r in route_demand_forecast(trips.where(trips["trip_date"] <= day), as_of).collect()}
    seen = Counter((r["route_id"], r["trip_date"]) for r in trips.select("trip_id", "route_id", "trip_date").distinct().collect())
    routes = {route for route, date in seen if date <= day}
    assert got.keys() == {(route, day + dt.timedelta(days=k)) for route in routes for k in range(1, 29)}
    plain = {(route, date): sum(seen[route, date - dt.timedelta(weeks=w)] for w in range(1, 13) if day - dt.timedelta(days=56) < date - dt.timedelta(weeks=w) <= day) / 8 for route, date in got}
    assert min(got.values()) >= 0
    assert sum((seen[k] - v) ** 2 for k, v in got.items()) <= sum((seen[k] - v) ** 2 for k, v in plain.items())


def test_savings_equal_looking_at_every_quote(spark, sf0001):
    t = read_tables(spark, sf0001)
    args = t.route_stops, t.transit_routes, t.travel_modes
    got = {tuple(r)[:3]: tuple(r)[3:] for r in cheaper_mode_savings(t.trips, *args).collect()}
    modes = {r["mode_id"]: r["mode_name"] for r in t.travel_modes.collect()}
    routes = {r["route_id"]: r for r in t.transit_routes.collect()}
    quotes = defaultdict(list)
    for quote in fare_quote(journey_legs(*args)).collect():
        quotes[quote["start_station_id"], quote["end_station_id"]].append((quote["fare_quote"], routes[quote["route_id"]]))
    want: dict = {}
    for trip in t.trips.distinct().collect():
        own = routes[trip["route_id"]]["mode_id"] if trip["route_id"] in routes else None
        there = quotes.get((trip["start_station_id"], trip["end_station_id"]), []) if own in modes else []
        offers = [(quote, route["mode_id"]) for quote, route in there if route["status"] == "active" and route["mode_id"] != own]
        if offers and trip["fare_paid"] > min(offers)[0]:
            quote, mode = min(offers)
            n, paid, quoted = want.get((trip["user_id"], own, mode), (0, Decimal(0), Decimal(0)))
            want[trip["user_id"], own, mode] = n + 1, paid + trip["fare_paid"], quoted + quote
    assert got == {k: (modes[k[1]], modes[k[2]], n, paid, quoted, paid - quoted) for k, (n, paid, quoted) in want.items()}
    assert got
