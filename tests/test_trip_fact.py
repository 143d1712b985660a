"""The trip fact and the reports on it, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from farebox import catalog
from farebox.operators import reports, trends
from farebox.sources.schemas import SCHEMAS


def table(spark, name, *rows):
    """Rows given as dicts; columns left out are null."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def trip(number, user, route, start, end, day, clock, fare, miles):
    begun = dt.datetime.fromisoformat(f"{day} {clock}")
    return {
        "trip_id": number, "user_id": user, "route_id": route, "start_station_id": start, "end_station_id": end,
        "trip_date": begun.date(), "start_time": begun, "fare_paid": D(fare), "distance_traveled": miles and D(miles), "payment_method": "card",
    }


@pytest.fixture()
def master(spark):
    saturday = trip(1, 1, 10, 100, 101, "2024-06-01", "09:59:59", "2.50", "4.00")
    trips = table(
        spark, "trips", saturday, saturday,
        trip(2, 1, 10, None, 999, "2024-06-03", "17:00:00", "3.00", None),
        trip(3, 2, 11, 101, 100, "2024-06-03", "20:00:00", "1.00", "2.00"),
        trip(4, 7, 10, 100, 101, "2024-06-03", "08:00:00", "9.00", "1.00"),  # unknown rider
        trip(5, 2, 12, 100, 101, "2024-06-03", "08:00:00", "9.00", "1.00"),  # route without mode
    )
    riders = table(spark, "riders", {"user_id": 1, "username": "ana"}, {"user_id": 2, "username": "ben"})
    routes = table(
        spark, "transit_routes", {"route_id": 10, "route_name": "Red", "mode_id": 1}, {"route_id": 11, "route_name": "Red", "mode_id": 2},
        {"route_id": 12, "route_name": "Blue"},
    )
    modes = table(spark, "travel_modes", {"mode_id": 1, "mode_name": "Bus"}, {"mode_id": 2, "mode_name": "Rail"})
    stations = table(
        spark, "transit_stations", {"station_id": 100, "station_name": "North", "city": "Ely"}, {"station_id": 101, "station_name": "South", "city": "Rye"}
    )
    return reports.trip_master(trips, riders, routes, modes, stations)


def test_trip_fact(master):
    rows = {r["trip_id"]: r for r in master.collect()}
    assert sorted(rows) == [1, 2, 3] and master.count() == 3
    first, second, third = rows[1], rows[2], rows[3]
    assert (first["username"], first["transportation_mode"], first["start_station"], first["end_city"]) == ("ana", "Bus", "North", "Rye")
    assert (first["day_of_week"], first["day_type"], first["hour"], first["time_period"]) == (6, "Weekend", 9, "Morning Rush")
    assert (second["start_station"], second["end_station"]) == (None, None)
    assert (second["day_of_week"], second["day_type"], second["time_period"]) == (1, "Weekday", "Evening Rush")
    assert (third["transportation_mode"], third["hour"], third["time_period"]) == ("Rail", 20, "Off Peak")


def test_key_figures(master):
    row = reports.kpi_summary(master).first()
    assert (row["total_users"], row["total_trips"], row["total_revenue"], row["total_distance"]) == (2, 3, D("6.50"), D("6.00"))
    assert (row["active_routes"], row["active_modes"]) == (1, 2)  # both routes are called Red
    assert (row["data_start_date"], row["data_end_date"]) == (dt.date(2024, 6, 1), dt.date(2024, 6, 3))
    assert row["avg_fare"] == pytest.approx(6.5 / 3) and row["avg_distance"] == pytest.approx(3)


def test_rush_periods(master):
    rows = {(r["day_type"], r["time_period"]): (r["trips"], r["revenue"], r["riders"]) for r in trends.rush_period_summary(master).collect()}
    assert rows == {
        ("Weekend", "Morning Rush"): (1, D("2.50"), 1), ("Weekday", "Evening Rush"): (1, D("3.00"), 1), ("Weekday", "Off Peak"): (1, D("1.00"), 1)
    }


def test_published_views_hold_their_reports(spark, sf0001):
    counts = {r["view_name"]: r["row_count"] for r in catalog.publish_bi_views(spark, sf0001).collect()}
    assert len(counts) == 8 and counts["v_tableau_kpi_summary"] == 1
    assert counts["v_tableau_master_data"] == catalog.trip_master(spark, sf0001).count()
    assert counts["v_mode_comparison"] == catalog.mode_comparison(spark, sf0001).count()
