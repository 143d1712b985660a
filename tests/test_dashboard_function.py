"""The rider dashboard as SQL clients call it."""

from __future__ import annotations

import tempfile

from farebox.operators.reports import rider_dashboard_lookup
from farebox.plans.dashboard_function import publish_dashboard_function
from farebox.sources.tables import read_tables, table_path


def test_function_equals_the_lookup_and_sees_later_trips(spark, sf0001):
    t = read_tables(spark, sf0001)
    folder = tempfile.mkdtemp(prefix="dashboard-test-") + "/trips"
    early = t.trips.where("trip_id % 2 = 0")
    early.write.parquet(folder)
    name = publish_dashboard_function(spark, f"parquet.`{folder}`", f"parquet.`{table_path(sf0001, 'transit_routes')}`")
    riders = [r["user_id"] for r in early.where("trip_date >= '2024-11-01'").select("user_id").distinct().limit(6).collect()]

    def call(rider) -> list[tuple]:
        return [tuple(r) for r in spark.sql(f"SELECT * FROM {name}({rider})").collect()]

    def lookup(trips, rider: int) -> list[tuple]:
        return [tuple(r) for r in rider_dashboard_lookup(trips, t.transit_routes, rider).collect()]

    for rider in [*riders, 1]:
        assert call(rider) == lookup(early, rider)
    assert call("NULL") == call(-1) == []
    t.trips.where("trip_id % 2 = 1").write.mode("append").parquet(folder)
    assert call(1) == lookup(t.trips, 1) != lookup(early, 1)
    plan = spark.sql(f"SELECT * FROM {name}(1)")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(user_id,1)" in plan
