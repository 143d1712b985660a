"""Steps that hold many small rows in memory spread them over all shuffle partitions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farebox.functions.joins import distinct_trips
from farebox.operators import quality, reports, summaries
from farebox.plans.corrections import correct_trips
from farebox.plans.insert import stored_ids
from farebox.plans.maintenance import create_store
from farebox.plans.merge import append_and_merge
from farebox.plans.reconcile import reconcile_rider_months
from farebox.sources.schemas import SCHEMAS, TRIPS
from farebox.streaming.summaries import unseen_trips


@pytest.fixture(scope="module")
def trips(spark):
    """2,000 trips, each stored twice (made up for the test)."""
    day = dt.date(2024, 5, 1)
    values = {"trip_id": F.col("id") % 2000, "user_id": F.col("id") % 50, "route_id": F.lit(1), "trip_date": F.date_add(F.lit(day), (F.col("id") % 5).cast("int")), "fare_paid": F.lit(Decimal("2.50"))}
    values["start_time"] = F.lit("2024-05-01 08:00:00")
    return spark.range(4000).select(*(values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TRIPS))


@pytest.fixture(scope="module")
def network(spark):
    routes = spark.range(1).select(*(F.lit(1 if f.name in ("route_id", "mode_id") else None).cast(f.dataType).alias(f.name) for f in SCHEMAS["transit_routes"]))
    modes = spark.range(1).select(*(F.lit(1 if f.name in ("mode_id", "mode_name") else None).cast(f.dataType).alias(f.name) for f in SCHEMAS["travel_modes"]))
    return routes, modes


def tasks(rows) -> int:
    return rows.rdd.getNumPartitions()


def test_distinct_trips_are_spread(spark, trips):
    found = distinct_trips(trips, "user_id")
    assert found.count() == 2000
    assert tasks(found) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_trips_with_mode_are_spread(spark, trips, network):
    found = reports.trips_with_mode(trips, *network, "user_id")
    assert found.count() == 2000
    assert tasks(found) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_unique_check_reads_trip_ids_spread(spark, trips):
    tables = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()} | {"trips": trips}
    found = quality.unique_check(tables)
    assert found.count() == 2000
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()


def test_stored_ids_are_spread(spark, trips, network, tmp_path):
    store = create_store(spark, str(tmp_path / "store"), trips, *network)
    found = stored_ids(store, trips)
    assert found.count() == 2000
    assert tasks(found) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_rider_months_take_one_shuffle(trips, network):
    built = summaries.monthly_summary_build(trips, *network)
    assert {(r["total_trips"], r["total_spent"], r["most_used_mode"]) for r in built.collect()} == {(40, Decimal("100.00"), "1")}
    plan = built._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange hashpartitioning(user_id") == 1 and "Exchange hashpartitioning(trip_id" not in plan


def written_together(store) -> bool:
    """Whether each month's rider-months and their modes were written in one pass."""
    months, modes = ({f.split("/_table=")[0] for f in store.paths(name)} for name in ("rider_months", "rider_month_modes"))
    return months == modes and not any("_month=" in folder for folder in months)


def test_rider_months_and_modes_are_written_in_one_pass(trips, network, spark, tmp_path):
    store = create_store(spark, str(tmp_path / "store"), trips, *network)
    assert written_together(store)
    correct_trips(store, trips.where("trip_id < 50").withColumn("withdrawn", F.lit(True)), *network)
    assert store.read("rider_month_modes").agg(F.sum("trips")).first()[0] == 1950 and written_together(store)


def test_reconciling_writes_rider_months_in_one_pass(trips, network, spark, tmp_path):
    store = create_store(spark, str(tmp_path / "store"), trips, *network)
    store.begin()
    store.commit({"rider_months": store.write_months("rider_months", store.read("rider_months").where("user_id > 10"))})
    assert reconcile_rider_months(store, *network).count() == 11
    assert store.read("rider_month_modes").agg(F.sum("trips")).first()[0] == 2000 and written_together(store)


def test_new_trips_rewrite_rider_months_in_one_pass(trips, network, spark, tmp_path):
    store = create_store(spark, str(tmp_path / "store"), trips.where("trip_id >= 100"), *network)
    changes, count = append_and_merge(store, trips.where("trip_id < 100").distinct(), *network)
    store.commit(**changes)
    assert count == 100 and written_together(store)
    assert store.read("rider_month_modes").agg(F.sum("trips")).first()[0] == 2000


def test_route_hours_add_up_trips_where_copies_meet(trips, spark, tmp_path):
    trips.write.parquet(str(tmp_path / "trips"))
    found = summaries.route_hour_counts(spark.read.schema(TRIPS).parquet(str(tmp_path / "trips")))
    assert [(r["trips"], r["revenue"]) for r in found.collect()] == [(2000, Decimal("5000.00"))]
    assert "Exchange hashpartitioning(trip_id" not in found._jdf.queryExecution().executedPlan().toString()


def test_replaced_trips_are_written_in_one_pass(trips, network, spark, tmp_path):
    store = create_store(spark, str(tmp_path / "store"), trips, *network)
    correct_trips(store, trips.where("trip_id < 100").withColumn("withdrawn", F.lit(True)), *network)
    assert store.read("trips").select("trip_id").distinct().count() == 1900
    assert all("_part=stays" in folder for folder in store.paths("trips"))


def test_rider_activity_does_not_multiply_rows(trips, network):
    found = reports.rider_activity(trips, network[0])
    assert {(r["total_trips"], r["total_spent"], r["modes_used"], r["active_months"]) for r in found.collect()} == {(40, Decimal("100.00"), 1, 1)}
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()


def test_new_trips_are_shuffled_once_by_id(trips):
    found = unseen_trips(trips, trips.where("trip_id < 500"))
    assert found.count() == 1500 and found.columns == trips.columns
    assert "REPARTITION_BY_COL" in found._jdf.queryExecution().executedPlan().toString()
