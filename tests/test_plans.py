"""Physical plan checks: pushdown, pruning, broadcast of checked dimensions,
partial top-k and no Python in the hot path."""

from __future__ import annotations

import pytest

from farebox import catalog
from farebox.operators import reports, trends


def plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


ALL_BATCH_JOBS = [
    "mode_comparison", "peak_usage", "revenue_trends", "user_segmentation", "trip_master", "kpi_summary",
    "route_optimization", "monthly_user_spending", "user_dashboard", "monthly_summary_build",
    "route_summary_build", "station_pair_flows", "rider_retention_cohorts", "unique_check",
    "foreign_key_check", "feed_violations", "fare_percentiles_by_mode", "route_stop_lists",
]


@pytest.mark.parametrize("name", ALL_BATCH_JOBS)
def test_no_python_udfs(spark, sf0001, name, capsys):
    text = plan(getattr(catalog, name)(spark, sf0001), capsys)
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


def test_trailing_window_reaches_the_scan(spark, sf0001, capsys):
    text = plan(catalog.peak_usage(spark, sf0001), capsys)
    assert "PushedFilters: [IsNotNull(trip_date), GreaterThanOrEqual(trip_date,2024-05-15)]" in text
    assert "ReadSchema: struct<trip_id:bigint,trip_date:date,start_time:timestamp_ntz,fare_paid:decimal(6,2)>" in text


def test_rider_lookup_filter_reaches_the_scan(spark, sf0001, capsys):
    text = plan(catalog.rider_dashboard_lookup(spark, sf0001), capsys)
    assert "EqualTo(user_id,1)" in text


def test_dimensions_are_broadcast(spark, sf0001, capsys):
    text = plan(catalog.trip_master(spark, sf0001), capsys)
    assert text.count("BroadcastHashJoin") >= 3


def test_top_k_is_limited_before_the_shuffle(spark, sf0001, capsys):
    text = plan(catalog.top_spenders_monthly(spark, sf0001), capsys)
    assert "WindowGroupLimit" in text and "Partial" in text


def test_dense_numbers_are_computed_per_value_range(spark, sf0001, capsys):
    from farebox.operators.trip_rows import assign_dense_ids
    from farebox.sources.tables import read_tables

    ids = read_tables(spark, sf0001).trips.select("trip_id").distinct()
    for numbered in (assign_dense_ids(ids, "trip_id", "n", 1, rows_per_bucket=500), assign_dense_ids(ids, "trip_id", "n")):
        numbering = [line for line in plan(numbered, capsys).splitlines() if "row_number()" in line]
        assert numbering and all("windowspecdefinition(_bucket" in line for line in numbering)
    assert assign_dense_ids(ids.where("false"), "trip_id", "n").count() == 0


def test_kpis_shuffle_few_columns_and_equal_those_of_the_trip_fact(spark, sf0001):
    master = catalog.trip_master(spark, sf0001)
    for lean, full in (
        (catalog.kpi_summary(spark, sf0001), reports.kpi_summary(master)),
        (catalog.rush_period_summary(spark, sf0001), trends.rush_period_summary(master)),
    ):
        assert sorted(lean.collect()) == sorted(full.collect())
        assert "station_name" not in lean._jdf.queryExecution().optimizedPlan().toString()
