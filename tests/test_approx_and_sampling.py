"""Approximate reports within their error bounds; sampling and numbering
against brute-force versions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from farebox import catalog
from farebox.operators import reference_sql, trip_rows
from farebox.sources.tables import read_tables

from compare import duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_kpi_within_five_percent(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    approx = catalog.approx_kpi_summary(spark, folder).first().asDict()
    exact = catalog.kpi_summary(spark, folder).first().asDict()
    for key, value in exact.items():
        if key in ("total_users", "active_routes", "active_modes"):
            assert abs(approx[key] - value) <= 0.05 * value
        elif isinstance(value, float):
            assert approx[key] == pytest.approx(value, rel=1e-12)
        else:
            assert approx[key] == value


def test_approx_monthly_riders_within_five_percent(spark, sf001):
    got = {r["month"]: r for r in catalog.approx_monthly_unique_riders(spark, sf001).collect()}
    want = duck(sf001).sql(
        "SELECT date_trunc('month', trip_date)::DATE, count(DISTINCT trip_id), count(DISTINCT user_id) "
        "FROM trips GROUP BY 1"
    ).fetchall()
    assert len(got) == len(want)
    for month, trips, riders in want:
        assert got[month]["trips"] == trips
        assert abs(got[month]["approx_riders"] - riders) <= 0.05 * riders


def test_fare_percentiles_rank_error(spark, sf001):
    got = catalog.fare_percentiles_by_mode(spark, sf001).collect()
    con = duck(sf001)
    fares = con.sql(
        "SELECT m.mode_name, t.fare_paid FROM (SELECT DISTINCT * FROM trips) t "
        "JOIN transit_routes r ON t.route_id = r.route_id JOIN travel_modes m ON r.mode_id = m.mode_id"
    ).fetchall()
    by_mode: dict[str, list] = {}
    for mode, fare in fares:
        by_mode.setdefault(mode, []).append(fare)
    assert sorted(r["mode_name"] for r in got) == sorted(by_mode)
    for row in got:
        values = sorted(by_mode[row["mode_name"]])
        n = len(values)
        assert row["trips"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (col, v)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_trip_sample_is_exact_n_smallest_hashes(spark, sf001):
    trips = read_tables(spark, sf001).trips
    sample = trip_rows.trip_sample(trips, n=500, seed=7)
    rows = sample.collect()
    assert len(rows) == 500
    assert len({r["trip_id"] for r in rows}) == 500
    # complete rows exactly as stored
    assert sample.exceptAll(trips.distinct()).count() == 0
    # brute force: the 500 smallest seeded hashes over all distinct trips
    brute = (
        trips.select("trip_id").distinct().withColumn("h", F.xxhash64(F.lit(7), "trip_id"))
        .orderBy("h", "trip_id").limit(500).collect()
    )
    assert {r["trip_id"] for r in rows} == {r["trip_id"] for r in brute}
    # a larger n gives a superset, and partitioning does not matter
    bigger = {r["trip_id"] for r in trip_rows.trip_sample(trips.repartition(13), n=900, seed=7).collect()}
    assert {r["trip_id"] for r in rows} <= bigger
    again = {r["trip_id"] for r in trip_rows.trip_sample(trips.repartition(3, "route_id"), n=500, seed=7).collect()}
    assert again == {r["trip_id"] for r in rows}


def test_trip_sample_with_n_above_trip_count(spark, sf0001):
    trips = read_tables(spark, sf0001).trips
    distinct = trips.select("trip_id").distinct().count()
    assert trip_rows.trip_sample(trips, n=distinct + 100, seed=1).count() == distinct


@pytest.mark.parametrize("rows_per_bucket", [10**9, 997])
def test_dense_numbers_across_buckets(spark, sf001, rows_per_bucket):
    trips = read_tables(spark, sf001).trips.repartition(7)
    ids = trips.select("trip_id").distinct()
    got = trip_rows.assign_dense_ids(ids, "trip_id", "trip_number", 1_000_000, rows_per_bucket)
    want = duck(sf001).sql(reference_sql.load("trip_numbers")).fetchall()
    assert sorted(tuple(r) for r in got.select("trip_id", "trip_number").collect()) == sorted(want)
