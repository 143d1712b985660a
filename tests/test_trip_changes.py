"""Corrected trips, merged accounts and the nightly run; corrections and accounts are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farebox.operators.accounts import duplicate_accounts
from farebox.operators.summaries import RIDER_MONTH_KEY
from farebox.plans import nightly
from farebox.plans.account_merge import merge_accounts
from farebox.plans.corrections import correct_trips
from farebox.plans.maintenance import VIEW_NAMES, retention_cleanup
from farebox.sources.tables import read_tables

from compare import normalized
from test_store_changes import assert_summaries_match, new_store

NOW = "2024-11-20 08:00:00"


@pytest.fixture()
def tables(spark, sf0001):
    return read_tables(spark, sf0001).as_dict()


def corrections_of(trips):
    """Every fifth trip withdrawn, and others with a new day, rider, route or fare; one trip is unknown."""
    part = F.pmod("trip_id", F.lit(10))
    changed = trips.withColumn("withdrawn", part.isin(0, 5)).withColumns(
        {
            "trip_date": F.when(part == 1, F.date_sub("trip_date", 40)).when(part == 2, F.date_trunc("month", "trip_date").cast("date")).otherwise(F.col("trip_date")),
            "user_id": F.when(part == 3, F.col("user_id") + 1).otherwise(F.col("user_id")),
            "route_id": F.when(part == 4, F.lit(7)).otherwise(F.col("route_id")),
            "fare_paid": F.when(part == 6, F.lit(1)).otherwise(F.col("fare_paid")).cast("decimal(6,2)"),
        }
    )
    return changed.unionByName(changed.limit(1).withColumn("trip_id", F.lit(-5).cast("bigint")))


def test_corrections_equal_a_fresh_build(spark, tables):
    store = new_store(spark, tables, tables["trips"])
    before = tables["trips"].distinct()
    wanted = corrections_of(tables["trips"])
    report = correct_trips(store, wanted, tables["transit_routes"], tables["travel_modes"], NOW).collect()
    after = wanted.where("not withdrawn and trip_id != -5").drop("withdrawn").distinct()
    assert normalized(store.read("trips").distinct().collect()) == normalized(after.collect())
    assert_summaries_match(store, tables)

    def places(trips):
        return {(r["trip_id"], r["user_id"], r["trip_date"].year, r["trip_date"].month) for r in trips.collect()}

    assert {tuple(r[c] for c in RIDER_MONTH_KEY) for r in report} == {place[1:] for place in places(before) ^ places(after)}
    kept = {tuple(r[c] for c in RIDER_MONTH_KEY): r for r in store.read("rider_months").collect()}
    left_empty = 0
    for r in report:
        now = kept.get(tuple(r[c] for c in RIDER_MONTH_KEY))
        left_empty += now is None
        expected = (0, 0, 0, 0, None) if now is None else tuple(now[c] for c in report[0].__fields__[3:])
        assert tuple(r)[3:] == expected
    assert left_empty

    version = store.versions()
    assert correct_trips(store, wanted, tables["transit_routes"], tables["travel_modes"], NOW).count() == 0
    assert store.versions() == version


def test_corrections_may_empty_the_store(spark, tables):
    store = new_store(spark, tables)
    gone = store.read("trips").withColumn("withdrawn", F.lit(True))
    correct_trips(store, gone, tables["transit_routes"], tables["travel_modes"], NOW)
    for name in ("trips", "rider_months", "rider_month_modes", "route_state", "route_hours"):
        assert store.read(name).count() == 0


def test_corrections_leave_routes_their_expired_trips(spark, tables):
    store = new_store(spark, tables, tables["trips"])
    retention_cleanup(store, "2024-11-15", 6)
    routes = {r["route_id"]: r for r in store.read("route_state").collect()}
    trip = store.read("trips").where("route_id = 7").limit(1).withColumn("withdrawn", F.lit(True))
    correct_trips(store, trip, tables["transit_routes"], tables["travel_modes"], NOW)
    for r in store.read("route_state").collect():
        assert r["total_trips"] == routes[r["route_id"]]["total_trips"] - (r["route_id"] == 7)
        assert r["first_trip_date"] == routes[r["route_id"]]["first_trip_date"]


def test_merged_accounts_take_over_trips_and_values(spark, tables):
    riders = tables["riders"]
    some = riders.orderBy("user_id").limit(40).collect()
    alike = {some[9]["user_id"]: some[3], some[12]["user_id"]: some[9], some[20]["user_id"]: some[15]}
    names = F.create_map(*(F.lit(v) for u, other in alike.items() for v in (u, f" {other['email'].upper()}")))
    emptied = F.col("user_id") == some[3]["user_id"]
    riders = riders.withColumn("email", F.coalesce(names[F.col("user_id")], "email")).withColumn("phone", F.when(~emptied, F.coalesce("phone", F.lit("555"))))
    riders = spark.createDataFrame(riders.collect(), riders.schema)
    groups = {}
    for r in duplicate_accounts(riders, tables["trips"]).collect():
        groups.setdefault(r["group_id"], []).append(r)

    store = new_store(spark, tables, tables["trips"])
    report = {r["user_id"]: r for r in merge_accounts(store, riders, tables["transit_routes"], tables["travel_modes"], NOW).collect()}
    assert {u: r["merged_accounts"] for u, r in report.items()} == {u: len(g) - 1 for u, g in groups.items()}
    assert {u: r["moved_trips"] for u, r in report.items()} == {u: sum(r["total_trips"] for r in g if r["user_id"] != u) for u, g in groups.items()}
    values = {r["user_id"]: r for r in riders.collect()}
    for user_id, row in report.items():
        accounts = [values[u] for u in sorted(r["user_id"] for r in groups[user_id])]
        for c in riders.columns[1:]:
            assert row[c] == next((a[c] for a in accounts if a[c] is not None), None)

    staying = {r["user_id"]: u for u, g in groups.items() for r in g}
    assert {r["user_id"] for r in store.read("riders").collect()} == {u for u in values if staying.get(u, u) == u}
    moved = {(r["trip_id"], staying.get(r["user_id"], r["user_id"])) for r in tables["trips"].collect()}
    assert {(r["trip_id"], r["user_id"]) for r in store.read("trips").collect()} == moved
    assert_summaries_match(store, tables)
    assert duplicate_accounts(store.read("riders"), store.read("trips")).count() == 0
    assert merge_accounts(store, store.read("riders"), tables["transit_routes"], tables["travel_modes"], NOW).count() == 0


def test_nightly_run_resumes_and_repeats_nothing(spark, tables, monkeypatch):
    dimensions = {k: v for k, v in tables.items() if k not in ("trips", "trip_feed")}
    whole, stopped = new_store(spark, tables, tables["trips"]), new_store(spark, tables, tables["trips"])
    report = nightly.nightly_refresh(whole, tables["trip_feed"], dimensions, now=NOW).first()
    batches = whole.read("batches")
    assert report["batches_accepted"] == batches.where("accepted").count() > 0
    assert report["batches_accepted"] + report["batches_rejected"] == tables["trip_feed"].select("batch_id").distinct().count()
    known = tables["trips"].select("trip_id").distinct().count()
    assert known + report["trips_added"] - report["trips_expired"] == report["trips_stored"] == whole.read("trips").select("trip_id").distinct().count()
    assert whole.read("trips").where("trip_date < '2023-11-15'").count() == 0
    assert all(spark.catalog.tableExists(name) for name in VIEW_NAMES)
    shown = spark.table("v_monthly_user_spending").agg(F.sum("total_trips")).first()[0]
    assert shown == whole.read("rider_months").join(tables["riders"], "user_id").agg(F.sum("total_trips")).first()[0]

    again = nightly.nightly_refresh(whole, tables["trip_feed"], dimensions, now=NOW).first()
    assert tuple(again) == (0, 0, 0, 0, report["trips_stored"], report["rider_months"])

    def fail(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(nightly, "retention_cleanup", fail)
        nightly.nightly_refresh(stopped, tables["trip_feed"], dimensions, now=NOW)
    nightly.nightly_refresh(stopped, tables["trip_feed"], dimensions, now=NOW)
    for name in ("trips", "rider_months", "route_state", "quarantine"):
        assert normalized(stopped.read(name).collect()) == normalized(whole.read(name).collect())
