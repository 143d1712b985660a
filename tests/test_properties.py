"""Properties: any split of trips into batches merges to the full build;
reports agree with each other."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farebox import catalog
from farebox.operators import summaries
from farebox.sources.tables import read_tables

from compare import normalized


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parts=st.integers(min_value=1, max_value=4), seed=st.integers(min_value=0, max_value=10_000))
def test_any_batch_split_merges_to_the_full_build(spark, sf0001, parts, seed):
    t = read_tables(spark, sf0001)
    group = F.pmod(F.xxhash64(F.lit(seed), "trip_id"), F.lit(parts))
    empty_months = spark.createDataFrame([], summaries.monthly_summary_build(t.trips, t.transit_routes, t.travel_modes).schema)
    months = empty_months
    modes = spark.createDataFrame([], "user_id bigint, year int, month int, mode_name string, trips bigint")
    route_state = spark.createDataFrame([], summaries.route_state_from_hours(summaries.route_hour_counts(t.trips)).schema)
    hours = spark.createDataFrame([], summaries.route_hour_counts(t.trips).schema)
    for i in range(parts):
        batch = t.trips.where(group == i)
        delta, delta_modes = summaries.rider_month_deltas(batch, t.transit_routes, t.travel_modes)
        months, modes = summaries.merge_rider_months(months, modes, delta, delta_modes)
        route_state, hours = summaries.merge_route_totals(route_state, hours, summaries.route_deltas(batch))
        months, modes, route_state, hours = months.cache(), modes.cache(), route_state.cache(), hours.cache()
    full = summaries.monthly_summary_build(t.trips, t.transit_routes, t.travel_modes)
    assert normalized(months.drop("last_updated").collect()) == normalized(full.drop("last_updated").collect())
    full_routes = summaries.route_summary_build(t.trips).drop("last_updated")
    got_routes = route_state.select(*full_routes.columns)
    assert normalized(got_routes.collect()) == normalized(full_routes.collect())


def test_mode_revenue_adds_up_to_the_kpi_row(spark, sf001):
    modes = catalog.mode_comparison(spark, sf001).agg(F.sum("total_revenue"), F.sum("total_trips")).first()
    kpi = catalog.kpi_summary(spark, sf001).first()
    monthly = catalog.mode_monthly_trends(spark, sf001).agg(F.sum("revenue"), F.sum("trips")).first()
    # every trip of a known rider on a known-mode route is in both
    assert modes[0] >= kpi["total_revenue"] and modes[1] >= kpi["total_trips"]
    assert (monthly[0], monthly[1]) == (modes[0], modes[1])


def test_segments_cover_every_rider(spark, sf001):
    dist = catalog.segment_distribution(spark, sf001).collect()
    riders = read_tables(spark, sf001).riders.count()
    assert sum(r["riders"] for r in dist) == riders
    assert abs(sum(r["share"] for r in dist) - 1.0) < 1e-9
    without = catalog.riders_without_trips(spark, sf001).count()
    zero = catalog.user_segmentation(spark, sf001).where("total_trips = 0").count()
    assert without == zero


def test_dashboard_filters_narrow_the_trip_fact(spark, sf001):
    from farebox.operators import reports

    t = read_tables(spark, sf001)
    master = reports.trip_master(t.trips, t.riders, t.transit_routes, t.travel_modes, t.transit_stations)
    segments = reports.rider_segments(t.riders, t.trips, t.transit_routes)
    everything = reports.trip_master_filter(master, segments)
    picked = reports.trip_master_filter(
        master, segments, date_from="2024-01-01", date_to="2024-06-30", modes=["Bus", "Subway"],
        payment_methods=["card", "Card"], user_segments=["Heavy User", "Regular User"],
    )
    want = everything.where(
        F.col("trip_date").between("2024-01-01", "2024-06-30")
        & F.col("transportation_mode").isin("Bus", "Subway")
        & F.col("payment_method").isin("card", "Card")
        & F.col("user_segment").isin("Heavy User", "Regular User")
    )
    assert picked.count() == want.count() > 0
    assert picked.exceptAll(want).count() == 0


def test_published_views_answer_sql(spark, sf0001):
    from farebox.plans import maintenance

    counts = {r.view_name: r.row_count for r in maintenance.publish_views(read_tables(spark, sf0001).as_dict()).collect()}
    assert len(counts) == 8
    for name, n in counts.items():
        assert spark.sql(f"SELECT count(*) FROM {name}").first()[0] == n
    assert counts["v_tableau_kpi_summary"] == 1
