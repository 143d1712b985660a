"""Inserting single trips and reconciling the rider-month summary; trips and drift are made up for the test."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farebox.operators import summaries
from farebox.plans.insert import insert_trips
from farebox.plans.maintenance import create_store
from farebox.plans.reconcile import reconcile_rider_months
from farebox.sources.schemas import TRIPS
from farebox.sources.tables import read_tables

from compare import normalized

NOW = "2024-11-20 08:00:00"


@pytest.fixture()
def tables(spark, sf0001):
    return read_tables(spark, sf0001).as_dict()


def new_store(spark, tables, trips=None):
    folder = tempfile.mkdtemp(prefix="store-test-") + "/store"
    trips = tables["trips"].limit(300) if trips is None else trips
    return create_store(spark, folder, trips, tables["transit_routes"], tables["travel_modes"], now="2024-11-01 00:00:00")


def assert_summaries_match(store, tables):
    """Both summaries equal a fresh build over the stored trips, apart from when rows changed."""
    trips = store.read("trips")
    built = summaries.monthly_summary_build(trips, tables["transit_routes"], tables["travel_modes"]).drop("last_updated")
    assert normalized(store.read("rider_months").select(built.columns).collect()) == normalized(built.collect())
    routes = summaries.route_summary_build(trips).drop("last_updated")
    assert normalized(store.read("route_state").select(routes.columns).collect()) == normalized(routes.collect())


def test_each_trip_is_accepted_or_refused_alone(spark, tables):
    store = new_store(spark, tables)
    stored = store.read("trips").first()
    rider, route = tables["riders"].first()["user_id"], tables["transit_routes"].first()["route_id"]
    day = dt.datetime(2024, 11, 19, 8, 30)
    good = {"trip_id": 900_000, "user_id": rider, "route_id": route, "trip_date": day.date(), "start_time": day, "fare_paid": Decimal("2.50")}
    cases = {
        900_000: ({}, []),
        900_001: ({"payment_method": "x" * 20, "trip_status": "cancelled", "created_at": day}, []),
        900_002: ({"payment_method": "x" * 21}, ["length:payment_method"]),
        900_003: ({"trip_status": "Completed"}, ["domain:trip_status"]),
        900_004: ({"user_id": -5, "start_station_id": -6}, ["foreign_key:start_station_id", "foreign_key:user_id"]),
        900_005: ({"fare_paid": None, "route_id": -1}, ["foreign_key:route_id", "not_null:fare_paid"]),
        stored["trip_id"]: ({}, ["unique:trip_id"]),
    }
    rows = [tuple({**good, **changed, "trip_id": trip_id}.get(c) for c in TRIPS.fieldNames()) for trip_id, (changed, _) in cases.items()]
    loose = spark.createDataFrame(rows * 2, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRIPS))
    report = insert_trips(store, loose, tables, NOW)
    got = {r["trip_id"]: r for r in report.collect()}
    assert {trip_id: r["rules"] for trip_id, r in got.items()} == {trip_id: rules for trip_id, (_, rules) in cases.items()}
    assert all(r["inserted"] == (not r["rules"]) for r in got.values())
    assert (got[900_000]["payment_method"], got[900_000]["trip_status"], got[900_000]["created_at"]) == ("card", "completed", dt.datetime.fromisoformat(NOW))
    assert store.read("trips").where("trip_id >= 900000").count() == 2
    assert_summaries_match(store, tables)
    again = {r["trip_id"]: r["rules"] for r in insert_trips(store, loose, tables, NOW).collect()}
    assert again[900_000] == again[900_001] == ["unique:trip_id"]
    assert {r["trip_id"]: r["rules"] for r in report.collect()}[900_000] == []


def test_no_good_trip_changes_nothing(spark, tables):
    store = new_store(spark, tables)
    version = store.versions()
    report = insert_trips(store, store.read("trips").limit(3), tables, NOW)
    assert report.where("inserted").count() == 0
    assert store.versions() == version
    assert insert_trips(store, tables["trips"].limit(0), tables, NOW).count() == 0


def test_reconcile_repairs_only_what_disagrees(spark, tables):
    store = new_store(spark, tables, tables["trips"])
    kept = store.read("rider_months")
    wrong = F.pmod(F.col("user_id"), F.lit(7))
    drifted = kept.where(wrong != 1).withColumn("total_trips", F.when(wrong == 2, F.col("total_trips") + 1).otherwise(F.col("total_trips")))
    store.begin()
    store.commit({"rider_months": store.write_months("rider_months", drifted)})
    report = reconcile_rider_months(store, tables["transit_routes"], tables["travel_modes"], NOW)
    expected = kept.where((wrong == 1) | (wrong == 2))
    assert normalized(report.select("user_id", "year", "month", "actual_trips").collect()) == normalized(expected.select("user_id", "year", "month", "total_trips").collect())
    assert report.where((wrong == 1) & F.col("recorded_trips").isNotNull()).count() == 0
    assert_summaries_match(store, tables)
    changed = store.read("rider_months").where(F.col("last_updated") == F.lit(NOW).cast("timestamp_ntz"))
    assert normalized(changed.select("user_id", "year", "month").collect()) == normalized(expected.select("user_id", "year", "month").collect())
    assert reconcile_rider_months(store, tables["transit_routes"], tables["travel_modes"], NOW).count() == 0


def test_retention_reports_what_it_removes(tables):
    kept = summaries.apply_trips_retention(tables["trips"], "2024-11-15", 6)
    old = tables["trips"].where("trip_date < '2024-05-15'")
    assert kept.removed == old.select("trip_id").distinct().count() > 0
    assert kept.trips.count() == tables["trips"].count() - old.count()
