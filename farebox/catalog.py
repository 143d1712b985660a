"""Named jobs over a folder of transit tables.

Each function takes a session and the folder holding the tables
(``<folder>/<table>.parquet``), runs one job with its default parameters
and returns the result DataFrame.  They are the entry points a scheduler
or a BI refresh calls; the operators they wrap take DataFrames and
parameters directly.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import accounts, churn, feed, forecast, journeys, network, quality, reports, summaries, travel, trends, trip_rows
from farebox.plans import account_merge as merging
from farebox.plans import dashboard_function, ingest, maintenance, nightly
from farebox.session import work_dir
from farebox.sources import streams
from farebox.sources.store import TripStore
from farebox.streaming import feed as stream_feed
from farebox.streaming import summaries as stream_summaries
from farebox.sources.tables import read_tables, table_path


def _t(spark: SparkSession, folder: str):
    return read_tables(spark, folder)


# --- reporting views -------------------------------------------------------


def mode_comparison(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.mode_comparison(t.trips, t.transit_routes, t.travel_modes)


def peak_usage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.peak_usage(_t(spark, folder).trips)


def revenue_trends(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_trends(_t(spark, folder).trips)


def user_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.user_segmentation(t.riders, t.trips, t.transit_routes)


def trip_master(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.trip_master(t.trips, t.riders, t.transit_routes, t.travel_modes, t.transit_stations)


def _kpi_trips(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.kpi_trips(t.trips, t.riders, t.transit_routes, t.travel_modes)


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.kpi_summary(_kpi_trips(spark, folder))


def approx_kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_kpi_summary(_kpi_trips(spark, folder))


def route_optimization(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.route_optimization(t.transit_routes, t.travel_modes, summaries.route_summary_build(t.trips))


def monthly_user_spending(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    built = summaries.monthly_summary_build(t.trips, t.transit_routes, t.travel_modes)
    return reports.monthly_user_spending(built, t.riders)


def user_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.user_dashboard(t.trips, t.transit_routes)


def rider_dashboard_lookup(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.rider_dashboard_lookup(t.trips, t.transit_routes, user_id=1)


def favorite_route(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.favorite_route(t.trips, t.transit_routes)


def lifetime_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.lifetime_stats(_t(spark, folder).trips)


def trip_master_filter(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    master = reports.trip_master(t.trips, t.riders, t.transit_routes, t.travel_modes, t.transit_stations)
    segments = reports.rider_segments(t.riders, t.trips, t.transit_routes)
    return reports.trip_master_filter(master, segments)


# --- summaries -------------------------------------------------------------


def monthly_summary_build(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return summaries.monthly_summary_build(t.trips, t.transit_routes, t.travel_modes)


def monthly_summary_upsert(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return summaries.monthly_summary_upsert(t.trips, t.transit_routes, t.travel_modes)


def route_summary_build(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.route_summary_build(_t(spark, folder).trips)


def route_totals_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.route_totals_upsert(_t(spark, folder).trips)


def avg_trip_cost(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.avg_trip_cost(monthly_summary_build(spark, folder))


def most_used_mode(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return summaries.most_used_mode(t.trips, t.transit_routes, t.travel_modes)


def avg_trips_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.avg_trips_per_day(_t(spark, folder).trips)


def peak_usage_hour(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.peak_usage_hour(_t(spark, folder).trips)


def trips_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Trips within the retention period; says in a warning how many distinct trips fall out."""
    kept = summaries.apply_trips_retention(_t(spark, folder).trips)
    logging.getLogger(__name__).warning("trips removed: %d", kept.removed)
    return kept.trips


def summaries_retention(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.summaries_retention(monthly_summary_build(spark, folder))


# --- further analyses ------------------------------------------------------


def approx_monthly_unique_riders(spark: SparkSession, folder: str) -> DataFrame:
    return trends.approx_monthly_unique_riders(_t(spark, folder).trips)


def fare_percentiles_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return trends.fare_percentiles_by_mode(t.trips, t.transit_routes, t.travel_modes)


def mode_monthly_trends(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return trends.mode_monthly_trends(t.trips, t.transit_routes, t.travel_modes)


def trip_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return trends.trip_status_summary(_t(spark, folder).trips)


def late_trip_report(spark: SparkSession, folder: str) -> DataFrame:
    return trends.late_trip_report(_t(spark, folder).trips)


def trip_date_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return trends.trip_date_mismatch(_t(spark, folder).trips)


def route_stop_lists(spark: SparkSession, folder: str) -> DataFrame:
    return trends.route_stop_lists(_t(spark, folder).route_stops)


def top_spenders_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return trends.top_spenders_monthly(monthly_summary_build(spark, folder))


def riders_without_trips(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return trends.riders_without_trips(t.riders, t.trips)


def mode_cost_per_mile(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return trends.mode_cost_per_mile(t.trips, t.transit_routes, t.travel_modes)


def route_duration_gap(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return trends.route_duration_gap(t.trips, t.transit_routes)


def route_hour_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return trends.route_hour_heatmap(_t(spark, folder).trips)


def segment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return trends.segment_distribution(reports.rider_segments(t.riders, t.trips, t.transit_routes))


def top_routes(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return trends.top_routes(t.trips, t.transit_routes, t.travel_modes)


def payment_method_trends(spark: SparkSession, folder: str) -> DataFrame:
    return trends.payment_method_trends(_t(spark, folder).trips)


def rush_period_summary(spark: SparkSession, folder: str) -> DataFrame:
    return trends.rush_period_summary(_kpi_trips(spark, folder))


def station_pair_flows(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return trends.station_pair_flows(t.trips, t.transit_stations)


def station_boardings(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return trends.station_boardings(t.trips, t.transit_stations)


def route_daily_trips(spark: SparkSession, folder: str) -> DataFrame:
    return trends.route_daily_trips(_t(spark, folder).trips)


def rider_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return trends.rider_retention_cohorts(_t(spark, folder).trips)


def mode_share_monthly(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return trends.mode_share_monthly(t.trips, t.transit_routes, t.travel_modes)


def fare_quote_gaps(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return journeys.fare_quote_gaps(t.trips, t.route_stops, t.transit_routes, t.travel_modes)


# --- trip rows and journeys ------------------------------------------------


def trip_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return trip_rows.trip_dedup(_t(spark, folder).trips)


def trip_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return trip_rows.trip_numbers(_t(spark, folder).trips)


def trip_sample(spark: SparkSession, folder: str) -> DataFrame:
    return trip_rows.trip_sample(_t(spark, folder).trips, n=1000, seed=42)


def journey_candidates(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return journeys.journey_candidates(t.route_stops, t.transit_routes, t.travel_modes)


def fare_quote(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return journeys.fare_quote(journeys.journey_legs(t.route_stops, t.transit_routes, t.travel_modes))


# --- data quality and the inbound feed -------------------------------------


def length_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.length_check(_t(spark, folder).as_dict())


def not_null_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.not_null_check(_t(spark, folder).as_dict())


def domain_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.domain_check(_t(spark, folder).as_dict())


def unique_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unique_check(_t(spark, folder).as_dict())


def foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.foreign_key_check(_t(spark, folder).as_dict())


def feed_type_check(spark: SparkSession, folder: str) -> DataFrame:
    return feed.feed_type_check(_t(spark, folder).trip_feed)


def feed_violations(spark: SparkSession, folder: str) -> DataFrame:
    return feed.feed_violations(_t(spark, folder).as_dict())


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder).as_dict()
    return feed.write_quarantine(t["trip_feed"], feed.feed_violations(t), _fresh_folder(spark, "quarantine"))


def feed_defaults(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder).as_dict()
    return feed.feed_defaults(t["trip_feed"], feed.feed_violations(t))


# --- store jobs ------------------------------------------------------------


def _fresh_folder(spark: SparkSession, name: str) -> str:
    return f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _new_store(spark: SparkSession, folder: str) -> tuple[TripStore, object]:
    t = _t(spark, folder)
    store = maintenance.create_store(spark, _fresh_folder(spark, "store"), t.trips, t.transit_routes, t.travel_modes)
    return store, t


def trip_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    store, t = _new_store(spark, folder)
    dims = {k: v for k, v in t.as_dict().items() if k not in ("trips", "trip_feed")}
    return ingest.ingest_feed(store, t.trip_feed, dims)


def trip_store_reload(spark: SparkSession, folder: str) -> DataFrame:
    store, t = _new_store(spark, folder)
    return maintenance.trip_store_reload(store, t.trips, t.transit_routes, t.travel_modes)


def retention_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    store, _ = _new_store(spark, folder)
    return maintenance.retention_cleanup(store)


def publish_bi_views(spark: SparkSession, folder: str) -> DataFrame:
    return maintenance.publish_views(_t(spark, folder).as_dict(), path=_fresh_folder(spark, "extracts"))


def trips_layout_write(spark: SparkSession, folder: str) -> DataFrame:
    return maintenance.trips_layout_write(_t(spark, folder).trips, _fresh_folder(spark, "trips-by-month"))


# --- streaming -------------------------------------------------------------


def _empty_store(spark: SparkSession) -> TripStore:
    store = TripStore(spark, _fresh_folder(spark, "store"))
    store.commit({}, {"job": "create"})
    return store


def rider_month_stream(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    store = _empty_store(spark)
    stream = streams.stored_table_stream(spark, folder, "trips")
    q = stream_summaries.maintain_summaries(
        stream, store, t.transit_routes, t.travel_modes, _fresh_folder(spark, "ckpt"), keep=["rider_months"]
    )
    q.awaitTermination()
    return store.read("rider_months").select(
        "user_id", "year", "month", "total_trips", "total_spent", "total_distance", "avg_trip_cost"
    )


def route_totals_stream(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    store = _empty_store(spark)
    stream = streams.stored_table_stream(spark, folder, "trips")
    q = stream_summaries.maintain_summaries(
        stream, store, t.transit_routes, t.travel_modes, _fresh_folder(spark, "ckpt"), keep=["routes"]
    )
    q.awaitTermination()
    return store.read("route_state").select("route_id", "total_trips", "total_revenue")


def feed_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    store, t = _new_store(spark, folder)
    dims = {k: v for k, v in t.as_dict().items() if k not in ("trips", "trip_feed")}
    # All files at once: the lines of a batch may lie in several of them.
    stream = streams.stored_table_stream(spark, folder, "trip_feed", max_files=None)
    q = stream_feed.stream_feed(stream, store, dims, _fresh_folder(spark, "ckpt"))
    q.awaitTermination()
    return store.read("batches").select("batch_id", "accepted", "trips_written")


def transfer_hubs(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return trends.transfer_hubs(t.trips, t.transit_stations)


def nearby_stations(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return network.nearby_stations(t.transit_stations, t.route_stops)


def route_segment_loads(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return network.route_segment_loads(t.trips, t.route_stops)


def duplicate_accounts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return accounts.duplicate_accounts(t.riders, t.trips)


def route_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.route_demand_forecast(_t(spark, folder).trips)


def cheaper_mode_savings(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return journeys.cheaper_mode_savings(t.trips, t.route_stops, t.transit_routes, t.travel_modes)


def linked_journeys(spark: SparkSession, folder: str) -> DataFrame:
    return travel.linked_journeys(_t(spark, folder).trips)


def fastest_connections(spark: SparkSession, folder: str) -> DataFrame:
    return travel.fastest_connections(_t(spark, folder).trips)


def rider_churn_risk(spark: SparkSession, folder: str) -> DataFrame:
    return churn.rider_churn_risk(_t(spark, folder).trips)


def account_merge(spark: SparkSession, folder: str) -> DataFrame:
    store, t = _new_store(spark, folder)
    return merging.merge_accounts(store, t.riders, t.transit_routes, t.travel_modes)


def nightly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    store, t = _new_store(spark, folder)
    dims = {k: v for k, v in t.as_dict().items() if k not in ("trips", "trip_feed")}
    return nightly.nightly_refresh(store, t.trip_feed, dims)


def publish_dashboard_function(spark: SparkSession, folder: str, user_id: int = 1) -> DataFrame:
    """Publish the dashboard function over the folder's files and call it for one rider."""
    trips, routes = (f"parquet.`{table_path(folder, name)}`" for name in ("trips", "transit_routes"))
    name = dashboard_function.publish_dashboard_function(spark, trips, routes)
    return spark.sql(f"SELECT * FROM {name}(:user_id)", args={"user_id": user_id})
