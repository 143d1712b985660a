"""Append new trips to the store and merge them into the summaries.

Only the months the new trips fall in are read and rewritten: the new
trips are added to their month folders, the rider-month state of those
months is merged with the new trips' aggregates, and the route state
(bounded by the network) is merged whole.  The caller commits the result
together with its own changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from farebox.operators import summaries
from farebox.sources.schemas import TRIPS
from farebox.sources.store import TripStore

RIDER_MONTHS = "rider_months"
ROUTES = "routes"


def append_and_merge(
    store: TripStore,
    new_trips: DataFrame,
    routes: DataFrame,
    modes: DataFrame,
    keep: Sequence[str] = (RIDER_MONTHS, ROUTES),
    now=None,
    gather: bool = True,
) -> tuple[dict, int]:
    """Write ``new_trips`` and the merged summaries into fresh folders.
    ``gather`` is that of ``write_months`` for the new trips.
    Returns the commit arguments and the number of rows appended."""
    trip_months = store.write_months("trips", new_trips, gather)
    if not trip_months:
        return {}, 0
    appended = store.spark.read.schema(TRIPS).parquet(*[f for v in trip_months.values() for f in v])
    existing = store.month_paths("trips")
    month_updates = {"trips": {k: existing.get(k, []) + v for k, v in trip_months.items()}}
    tables: dict = {}
    if RIDER_MONTHS in keep:
        touched = sorted(trip_months)
        delta, delta_modes = summaries.deltas_from_parts(
            store.keep("rider_month_parts", summaries.rider_month_parts(appended, routes, modes))
        )
        merged = summaries.merged_rider_months(
            store.read_months("rider_months", touched),
            store.read_months("rider_month_modes", touched),
            delta,
            delta_modes,
            now,
        )
        month_updates |= store.write_rider_months(merged)
    if ROUTES in keep:
        delta_hours = store.keep("route_hour_parts", summaries.route_deltas(appended))
        state, hours = summaries.merge_route_totals(store.read("route_state"), store.read("route_hours"), delta_hours, now)
        tables["route_state"] = [store.write("route_state", state)]
        tables["route_hours"] = [store.write("route_hours", hours)]
    return {"tables": tables, "month_updates": month_updates}, appended.count()
