"""The trip store: month-keyed tables, retention, reload and all-or-nothing commits."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from farebox.operators import summaries
from farebox.plans import maintenance
from farebox.sources.tables import read_tables

from compare import normalized


@pytest.fixture()
def store_and_tables(spark, sf0001):
    t = read_tables(spark, sf0001)
    store = maintenance.create_store(
        spark, os.path.join(tempfile.mkdtemp(prefix="store-"), "s"), t.trips, t.transit_routes, t.travel_modes
    )
    return store, t


def test_store_keeps_rows_by_month(store_and_tables):
    store, t = store_and_tables
    assert store.read("trips").exceptAll(t.trips).count() == 0
    assert store.read("trips").count() == t.trips.count()
    months = store.month_keys("trips")
    assert months == sorted(r[0] for r in t.trips.select(F.date_format("trip_date", "yyyy-MM")).distinct().collect())
    one = store.read_months("trips", [months[0]])
    assert one.count() == t.trips.where(F.date_format("trip_date", "yyyy-MM") == months[0]).count()


def test_retention_drops_months_and_is_idempotent(store_and_tables):
    store, t = store_and_tables
    routes_before = normalized(store.read("route_state").collect())
    deleted = maintenance.retention_cleanup(store).first()["rows_deleted"]
    assert deleted == summaries.removed_trip_count(t.trips).first()[0]
    kept = summaries.trips_retention(t.trips)
    assert store.read("trips").count() == kept.count()
    assert store.read("trips").exceptAll(kept).count() == 0
    want = summaries.summaries_retention(summaries.monthly_summary_build(t.trips, t.transit_routes, t.travel_modes))
    assert normalized(store.read("rider_months").drop("last_updated").collect()) == normalized(
        want.drop("last_updated").collect()
    )
    assert normalized(store.read("route_state").collect()) == routes_before
    versions = store.versions()
    assert maintenance.retention_cleanup(store).first()["rows_deleted"] == 0
    assert store.versions() == versions


def test_reload_replaces_everything(store_and_tables, spark):
    store, t = store_and_tables
    maintenance.retention_cleanup(store)
    written = maintenance.trip_store_reload(store, t.trips, t.transit_routes, t.travel_modes).first()[0]
    assert written == t.trips.select("trip_id").distinct().count()
    assert store.read("trips").count() == written
    rebuilt = summaries.monthly_summary_build(t.trips, t.transit_routes, t.travel_modes).drop("last_updated")
    assert normalized(store.read("rider_months").drop("last_updated").collect()) == normalized(rebuilt.collect())


def test_failed_job_leaves_previous_version(store_and_tables):
    store, t = store_and_tables
    before = store.versions()
    count_before = store.read("trips").count()
    broken = t.trips.withColumn("fare_paid", F.raise_error(F.lit("made-up failure for the test")))
    with pytest.raises(Exception):
        maintenance.trip_store_reload(store, broken, t.transit_routes, t.travel_modes)
    assert store.versions() == before
    assert store.read("trips").count() == count_before
