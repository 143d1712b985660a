"""Store jobs: building, reloading, retention, layout and publishing.

Every job that changes the store writes its new folders first and commits
them in one manifest, so trips and summaries change together or not at all.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.calendar import as_date, month_start
from farebox.operators import reports, summaries
from farebox.sources.schemas import TRIPS
from farebox.sources.store import TripStore, month_key


def _write_all(store: TripStore, trips: DataFrame, routes: DataFrame, modes: DataFrame, now) -> tuple[dict, DataFrame]:
    """Write trips and freshly built summaries; returns the table entries
    and the written trips as read back."""
    trip_months = store.write_months("trips", trips, gather=False)
    stored = store.spark.read.schema(TRIPS).parquet(*[f for v in trip_months.values() for f in v]) if trip_months else (
        store.read("trips")
    )
    hours = store.write("route_hours", summaries.route_hour_counts(stored))
    route_state = summaries.route_state_from_hours(store.spark.read.parquet(hours), now)
    written = {
        "trips": trip_months,
        **store.write_rider_months(summaries.rider_months_with_modes(stored, routes, modes, now)),
        "route_hours": [hours],
        "route_state": [store.write("route_state", route_state)],
    }
    return written, stored


def create_store(
    spark: SparkSession, root: str, trips: DataFrame, routes: DataFrame, modes: DataFrame, now=None
) -> TripStore:
    """Create a store at ``root`` holding ``trips`` as given and summaries built from them."""
    store = TripStore(spark, root)
    if store.exists():
        raise FileExistsError(f"a trip store already exists at {root}")
    written, _ = _write_all(store, trips, routes, modes, now)
    store.commit(written, {"job": "create"})
    return store


def trip_store_reload(store: TripStore, trips: DataFrame, routes: DataFrame, modes: DataFrame, now=None) -> DataFrame:
    """Replace the whole trip store with one row per distinct trip of the
    extract and rebuild every summary from empty state.  Returns one row
    with ``trips_written``.  The previous store stays current until the
    single commit at the end."""
    store.begin()
    written, stored = _write_all(store, trips.distinct(), routes, modes, now)
    count = stored.count()
    store.commit(written, {"job": "reload", "trips_written": count})
    return store.spark.createDataFrame([(count,)], "trips_written bigint")


def retention_cleanup(store: TripStore, as_of: dt.date | str | None = None, months_to_keep: int = 12) -> DataFrame:
    """Remove trips dated before the retention cutoff and rider-month
    summaries of months before the cutoff month; route summaries are left
    as they are.  Months wholly before the cutoff are dropped from the
    store without being rewritten; only the cutoff month's trips are read
    and rewritten.  Returns one row with ``rows_deleted``, the number of
    distinct trips removed; a second run with the same cutoff removes
    nothing."""
    store.begin()
    cut = summaries.retention_cutoff(as_of, months_to_keep)
    boundary = month_key(cut.year, cut.month)
    expired = [k for k in store.month_keys("trips") if k < boundary]
    before = F.col("trip_date") < F.lit(cut)
    old = store.read_months("trips", expired + [boundary]).where(before)
    deleted = old.select("trip_id").distinct().count()
    updates: dict = {}
    drops: dict = {"trips": list(expired)}
    if store.read_months("trips", [boundary]).where(before).limit(1).count() > 0:
        kept = store.write_months("trips", store.read_months("trips", [boundary]).where(~before))
        if kept:
            updates["trips"] = kept
        else:
            drops["trips"].append(boundary)
    for name in ("rider_months", "rider_month_modes"):
        drops[name] = [k for k in store.month_keys(name) if k < boundary]
    if updates or any(drops.values()):
        store.commit(
            info={"job": "retention", "cutoff": cut.isoformat(), "rows_deleted": deleted},
            month_updates=updates,
            month_drops=drops,
        )
    return store.spark.createDataFrame([(deleted,)], "rows_deleted bigint")


def trips_layout_write(trips: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write every trip row, copies included and unchanged, into ``path``
    split by trip month, ordered by rider and date inside each month.

    Rows are range-partitioned on (trip_month, user_id, trip_date), so each
    task writes a contiguous key range and a hot month is spread over many
    tasks and files whose Parquet statistics do not overlap.  Returns the
    rows per trip month read back from the written folder."""
    laid = trips.withColumn("trip_month", month_start(F.col("trip_date")))
    order = ("trip_month", "user_id", "trip_date")
    parts = [] if partitions is None else [partitions]  # otherwise Spark merges ranges by their measured size
    ordered = laid.repartitionByRange(*parts, *order).sortWithinPartitions(*order)
    ordered.write.mode("errorifexists").partitionBy("trip_month").parquet(path)
    written = trips.sparkSession.read.parquet(path)
    return written.groupBy("trip_month").agg(F.count(F.lit(1)).alias("rows"))


VIEW_NAMES = [
    "v_monthly_user_spending",
    "v_mode_comparison",
    "v_route_optimization",
    "v_peak_usage_analysis",
    "v_user_segmentation",
    "v_revenue_trends",
    "v_tableau_master_data",
    "v_tableau_kpi_summary",
]


def reporting_views(
    tables: Mapping[str, DataFrame],
    as_of: dt.date | str | None = None,
    rider_months: DataFrame | None = None,
    route_summary: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """The eight reporting views by their published names.  Summaries that are not given are built from the trips."""
    trips = tables["trips"]
    riders = tables["riders"]
    routes = tables["transit_routes"]
    modes = tables["travel_modes"]
    stations = tables["transit_stations"]
    day = as_date(as_of)
    master = reports.trip_master(trips, riders, routes, modes, stations)
    if rider_months is None:
        rider_months = summaries.monthly_summary_build(trips, routes, modes)
    if route_summary is None:
        route_summary = summaries.route_summary_build(trips)
    return {
        "v_monthly_user_spending": reports.monthly_user_spending(rider_months, riders),
        "v_mode_comparison": reports.mode_comparison(trips, routes, modes),
        "v_route_optimization": reports.route_optimization(routes, modes, route_summary),
        "v_peak_usage_analysis": reports.peak_usage(trips, day),
        "v_user_segmentation": reports.user_segmentation(riders, trips, routes),
        "v_revenue_trends": reports.revenue_trends(trips, day),
        "v_tableau_master_data": master,
        "v_tableau_kpi_summary": reports.kpi_summary(master),
    }


def publish_views(
    tables: Mapping[str, DataFrame],
    as_of: dt.date | str | None = None,
    path: str | None = None,
    extract_format: str = "parquet",
) -> DataFrame:
    """Register the reporting views as temporary views for SQL and BI
    clients and, when ``path`` is given, write one extract per view under
    it.  Returns each view name with its row count."""
    views = reporting_views(tables, as_of)
    spark = next(iter(tables.values())).sparkSession
    counts = []
    for name in VIEW_NAMES:
        df = views[name]
        df.createOrReplaceTempView(name)
        if path is not None:
            if name == "v_tableau_kpi_summary" and extract_format == "parquet":
                # The KPIs are those of the trip fact, which has just been written.
                df = reports.kpi_summary(spark.read.parquet(f"{path.rstrip('/')}/v_tableau_master_data"))
            df.write.mode("errorifexists").format(extract_format).save(f"{path.rstrip('/')}/{name}")
            counts.append((name, spark.read.format(extract_format).load(f"{path.rstrip('/')}/{name}").count()))
        else:
            counts.append((name, spark.table(name).count()))
    return spark.createDataFrame(counts, "view_name string, row_count bigint")
