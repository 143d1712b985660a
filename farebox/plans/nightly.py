"""The whole nightly run over a trip store."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.plans.ingest import ingest_feed
from farebox.plans.maintenance import reporting_views, retention_cleanup
from farebox.sources.store import TripStore


def nightly_refresh(
    store: TripStore,
    feed: DataFrame,
    dimensions: Mapping[str, DataFrame],
    as_of: dt.date | str | None = None,
    months_to_keep: int = 12,
    now=None,
) -> DataFrame:
    """Take in waiting feed batches, expire old trips, republish the reporting views and report what was done.

    Each step is one commit that a second run finds done, so a run that was
    stopped anywhere is simply started again.  The views on monthly spending
    and on routes show the kept summaries, the others the stored trips."""
    decided = store.read("batches").select("batch_id")
    batches = ingest_feed(store, feed, dimensions, now).join(decided, "batch_id", "left_anti")
    taken = batches.agg(F.count_if("accepted"), F.count_if(~F.col("accepted")), F.coalesce(F.sum("trips_written"), F.lit(0))).first()
    expired = retention_cleanup(store, as_of, months_to_keep).first()["rows_deleted"]

    trips, rider_months = store.read("trips"), store.read("rider_months")
    kept = {"rider_months": rider_months, "route_summary": store.read("route_state")}
    for name, view in reporting_views({**dimensions, "trips": trips}, as_of, **kept).items():
        view.createOrReplaceTempView(name)
    report = (*taken, expired, trips.select("trip_id").distinct().count(), rider_months.count())
    names = ("batches_accepted", "batches_rejected", "trips_added", "trips_expired", "trips_stored", "rider_months")
    return store.spark.createDataFrame([report], ", ".join(f"{name} bigint" for name in names))
