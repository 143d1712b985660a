"""Compare the kept rider-month summary with the stored trips, and repair it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.calendar import as_date
from farebox.operators import summaries
from farebox.operators.summaries import RIDER_MONTH_KEY
from farebox.sources.store import TripStore, month_key

#: Totals as the reports name them: in the summary, in the summary as recorded, and as the trips have them.
TOTALS = {"total_trips": "trips", "total_spent": "spent", "total_distance": "distance"}


def rider_month_differences(recorded: DataFrame, actual: DataFrame) -> DataFrame:
    """Rider-months of ``actual`` whose trips, spend or distance ``recorded`` lacks or has otherwise, with their ``modes``.

    Rider-months that only ``recorded`` has are left alone: summaries may outlive their trips."""
    kept = recorded.select(*RIDER_MONTH_KEY, *(F.col(c).alias(f"recorded_{name}") for c, name in TOTALS.items()))
    true = actual.select(*RIDER_MONTH_KEY, *(F.col(c).alias(f"actual_{name}") for c, name in TOTALS.items()), "modes")
    same = [F.col(f"recorded_{name}").eqNullSafe(F.col(f"actual_{name}")) for name in TOTALS.values()]
    return true.join(kept, RIDER_MONTH_KEY, "left").where(~(same[0] & same[1] & same[2])).select(
        *RIDER_MONTH_KEY, *(f"{side}_{name}" for side in ("recorded", "actual") for name in TOTALS.values()), "modes"
    )


def reconcile_rider_months(store: TripStore, routes: DataFrame, modes: DataFrame, now=None, since: dt.date | str | None = None) -> DataFrame:
    """Report every rider-month whose kept totals disagree with the stored trips, and repair these rows.

    Only months with a disagreement are rewritten, in one commit, and only
    repaired rows get a new ``last_updated``; so a second run reports
    nothing.  ``since`` leaves out trips of earlier months: after
    retention has cut into a month, its summary rightly counts more than
    its trips do.  The report is kept in the store's folder."""
    store.begin()
    trips = store.read("trips")
    if since is not None:
        trips = trips.where(F.col("trip_date") >= F.lit(as_date(since).replace(day=1)))
    # Dealt by rider-month, the trips' figures stay where they are for the comparison.
    actual = summaries.rider_months_with_modes(trips, routes, modes, by_range=False)
    report = store.new_folder("reconciled")
    rider_month_differences(store.read("rider_months"), actual).write.mode("errorifexists").parquet(report)
    wrong = store.spark.read.parquet(report)
    months = [(r["year"], r["month"]) for r in wrong.select("year", "month").distinct().collect()]
    if not months:
        return wrong.drop("modes")

    keys = [month_key(*m) for m in months]
    missing = (
        (F.col(f"actual_{name}") - F.coalesce(f"recorded_{name}", F.lit(0))).cast(wrong.schema[f"actual_{name}"].dataType).alias(c)
        for c, name in TOTALS.items()
    )
    repaired = summaries.merged_rider_months(
        store.read_months("rider_months", keys),
        store.read_months("rider_month_modes", keys).join(wrong.select(*RIDER_MONTH_KEY), RIDER_MONTH_KEY, "left_anti"),
        wrong.select(*RIDER_MONTH_KEY, *missing),
        wrong.select(*RIDER_MONTH_KEY, F.inline("modes")),
        now,
    )
    store.commit(info={"job": "reconcile"}, month_updates=store.write_rider_months(repaired))
    return wrong.drop("modes")
