"""Journeys, fastest connections and churn risk against plain Python versions; odd trips are made up for the test."""

from __future__ import annotations

import datetime as dt
import heapq
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farebox.operators.churn import rider_churn_risk
from farebox.operators.travel import fastest_connections, linked_journeys
from farebox.sources.schemas import TRIPS
from farebox.sources.tables import read_tables

from compare import normalized


def made_up_trips(spark, count=600, riders=4, stations=12, seed=5):
    """Dense trips of few riders, with ties, missing and impossible ends, and repeated rows."""
    rng = random.Random(seed)
    rows = []
    for trip_id in range(count):
        start = dt.datetime(2024, 3, 1) + dt.timedelta(minutes=15 * rng.randrange(1200))
        end = rng.choice([None, start - dt.timedelta(hours=1), start, *(start + dt.timedelta(minutes=rng.randrange(1, 200)) for _ in range(5))])
        row = {
            "trip_id": trip_id, "user_id": min(rng.randrange(riders * 2), riders), "route_id": rng.randrange(5), "trip_date": start.date(),
            "start_station_id": rng.choice([None, *range(stations)]), "end_station_id": rng.choice([None, *range(stations)]),
            "start_time": start, "end_time": end, "fare_paid": Decimal(rng.randrange(900)) / 100,
        }
        rows += [tuple(row.get(c) for c in TRIPS.fieldNames())] * rng.choice([1, 1, 1, 3])
    return spark.createDataFrame(rows, TRIPS)


def plain_journeys(trips, gap_minutes):
    by_rider = defaultdict(list)
    for trip in {r["trip_id"]: r for r in trips.collect()}.values():
        by_rider[trip["user_id"]].append(trip)
    journeys = []
    for rider, rides in by_rider.items():
        latest = None
        for ride in sorted(rides, key=lambda r: (r["start_time"], r["trip_id"])):
            start, end = ride["start_time"], ride["end_time"]
            end = start if end is None or end < start else end
            if latest is None or start > latest + dt.timedelta(minutes=gap_minutes):
                journeys.append([])
                latest = end
            latest = max(latest, end)
            journeys[-1].append((ride, end))
    return [
        (rides[0][0]["trip_id"], rides[0][0]["user_id"], rides[0][0]["start_time"], max(end for _, end in rides), rides[0][0]["start_station_id"],
         rides[-1][0]["end_station_id"], [r["route_id"] for r, _ in rides], len(rides), sum(r["fare_paid"] for r, _ in rides))
        for rides in journeys
    ]


@pytest.mark.parametrize("gap_minutes", [0, 15, 60])
def test_journeys_equal_a_walk_through_each_riders_trips(spark, gap_minutes):
    trips = made_up_trips(spark)
    expected = plain_journeys(trips, gap_minutes)
    assert any(len(j[6]) > 2 and j[2].date() != j[3].date() for j in expected)
    assert normalized(linked_journeys(trips, gap_minutes).collect()) == normalized(expected)


def test_journeys_of_stored_trips(spark, sf0001):
    trips = read_tables(spark, sf0001).trips
    assert normalized(linked_journeys(trips).collect()) == normalized(plain_journeys(trips, 60))
    assert linked_journeys(trips.limit(0)).count() == 0


def plain_minutes(trips, start, change_minutes):
    times = defaultdict(list)
    for r in {r["trip_id"]: r for r in trips.collect()}.values():
        a, b = r["start_station_id"], r["end_station_id"]
        if None not in (a, b, r["end_time"]) and a != b and r["end_time"] >= r["start_time"]:
            times[a, b].append((r["end_time"] - r["start_time"]).total_seconds() / 60)
    rides = defaultdict(dict)
    for (a, b), minutes in times.items():
        rides[a][b] = sum(minutes) / len(minutes)
    found, waiting = {}, [(0.0, start)]
    while waiting:
        minutes, station = heapq.heappop(waiting)
        if station not in found:
            found[station] = minutes
            for other, ride in rides[station].items():
                heapq.heappush(waiting, (minutes + ride + (change_minutes if station != start else 0), other))
    return {s: m for s, m in found.items() if s != start}, rides


@pytest.mark.parametrize("count, stations, change_minutes", [(600, 12, 5), (150, 60, 0), (150, 60, 30)])
def test_connections_equal_a_shortest_path_search(spark, count, stations, change_minutes):
    trips = made_up_trips(spark, count, stations=stations, seed=count + change_minutes)
    expected, rides = plain_minutes(trips, 3, change_minutes)
    got = fastest_connections(trips, 3, change_minutes).collect()
    assert {r["station_id"]: pytest.approx(r["minutes"]) for r in got} == expected
    assert len(got) == len(expected)
    for r in got:
        way = r["stations"]
        assert (way[0], way[-1]) == (3, r["station_id"])
        assert sum(rides[a][b] for a, b in zip(way, way[1:])) + change_minutes * (len(way) - 2) == pytest.approx(r["minutes"])


def test_connections_from_the_busiest_station_or_none(spark, sf0001):
    trips = read_tables(spark, sf0001).trips
    starts = trips.where("start_station_id is not null").select("trip_id", "start_station_id").distinct().groupBy("start_station_id").count()
    busiest = min(starts.collect(), key=lambda r: (-r["count"], r["start_station_id"]))["start_station_id"]
    assert {r["stations"][0] for r in fastest_connections(trips).collect()} == {busiest}
    assert fastest_connections(trips, -1).count() == 0
    assert fastest_connections(trips.limit(0)).count() == 0


def error_against_plain(trips, day, horizon):
    """Mean squared errors of the forecast and of the shares of riders with and without a recent trip."""
    length = dt.timedelta(days=horizon)
    days = defaultdict(set)
    for r in trips.select("user_id", "trip_date").collect():
        days[r["user_id"]].add(r["trip_date"])

    def riders(on):
        """(recent trip or none, stopped afterwards) of each rider known on a day."""
        return {u: (any(on - length < d <= on for d in ds), not any(on < d <= on + length for d in ds)) for u, ds in days.items() if min(ds) <= on}

    before, now = riders(day - length), riders(day)
    share = {}
    for active in (True, False):
        outcomes = [stopped for was, stopped in before.values() if was == active]
        share[active] = sum(outcomes) / len(outcomes)
    risk = {r["user_id"]: r["churn_risk"] for r in rider_churn_risk(trips, day, horizon).collect()}
    assert set(risk) == set(now) and all(0 <= p <= 1 for p in risk.values())
    mean = lambda errors: sum(errors) / len(now)
    return mean([(risk[u] - stopped) ** 2 for u, (_, stopped) in now.items()]), mean([(share[active] - stopped) ** 2 for active, stopped in now.values()])


@pytest.mark.parametrize("day, horizon", [("2024-10-18", 28), ("2024-05-01", 28), ("2024-02-10", 14), ("2023-09-01", 42)])
def test_churn_risk_beats_the_shares_of_active_and_inactive_riders(spark, sf001, day, horizon):
    own, plain = error_against_plain(read_tables(spark, sf001).trips, dt.date.fromisoformat(day), horizon)
    assert own < plain


def test_later_trips_do_not_change_churn_risk(spark, sf0001):
    trips = read_tables(spark, sf0001).trips
    known = trips.where("trip_date <= '2024-10-18'")
    assert normalized(rider_churn_risk(trips).collect()) == normalized(rider_churn_risk(known.unionByName(known)).collect())
    assert rider_churn_risk(trips.where(F.lit(False))).count() == 0
    first_days = rider_churn_risk(trips, trips.where("trip_date >= '2021-01-01'").agg(F.min("trip_date")).first()[0])
    assert {r["churn_risk"] for r in first_days.collect()} == {0.5}
