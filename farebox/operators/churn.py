"""Which riders are about to stop travelling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.calendar import as_date
from farebox.functions.joins import distinct_trips
from farebox.operators.forecast import DEFAULT_FORECAST_AS_OF

#: How many horizons back a rider's trips are counted.
HISTORY = 12
#: A group's own share weighs as much as that of its wider group once it has this many riders.
STEADY = 50


def _habits(trips: DataFrame, day: dt.date, horizon: int) -> DataFrame:
    """Each rider known on ``day``: trips in the last horizon or none, and the usual number of trips per horizon."""
    age = F.datediff(F.lit(day), F.col("trip_date"))
    riders = trips.where(age >= 0).groupBy("user_id").agg(
        F.count_if(age < horizon).alias("lately"),
        F.count_if(age < HISTORY * horizon).alias("trips"),
        F.max(age).alias("known_days"),
    )
    horizons = F.least(F.lit(float(HISTORY)), F.greatest(F.lit(1.0), F.col("known_days") / horizon))
    # Steps of half a power of two, from riders without trips (0) upwards.
    rate = F.when(F.col("trips") > 0, F.greatest(F.lit(1), F.round(2 * F.log2(F.col("trips") / horizons)) + 9)).otherwise(0)
    return riders.select("user_id", (F.col("lately") > 0).alias("active"), rate.cast("int").alias("rate"))


def _shrunk(stopped: Column, riders: Column, wider: Column) -> Column:
    return (stopped + STEADY * wider) / (riders + STEADY)


def rider_churn_risk(trips: DataFrame, as_of: dt.date | str | None = None, horizon: int = 28) -> DataFrame:
    """Probability that each rider makes no trip in the ``horizon`` days after ``as_of``.

    Riders are grouped by whether they travelled in the last ``horizon``
    days and by how often they usually do.  A group's risk is the share of
    such riders, formed one horizon earlier, who then stopped; small groups
    lean on the share of all active or all inactive riders.  Later trips
    change nothing."""
    day = as_date(as_of) if as_of is not None else DEFAULT_FORECAST_AS_OF
    before = day - dt.timedelta(days=horizon)
    known = distinct_trips(trips.where(F.col("trip_date") <= F.lit(day)), "user_id", "trip_date")
    came = known.where(F.col("trip_date") > F.lit(before)).select("user_id").distinct().withColumn("came", F.lit(True))
    outcome = _habits(known, before, horizon).join(came, "user_id", "left").withColumn("stopped", F.col("came").isNull().cast("int"))
    groups = outcome.groupBy("active", "rate").agg(F.sum("stopped").alias("stopped"), F.count(F.lit(1)).alias("riders"))
    wider = groups.groupBy("active").agg((F.sum("stopped") / F.sum("riders")).alias("share"))
    risks = groups.join(wider, "active").select("active", "rate", _shrunk(F.col("stopped"), F.col("riders"), F.col("share")).alias("risk"))
    now = _habits(known, day, horizon).join(risks, ["active", "rate"], "left").join(wider, "active", "left")
    # Without any earlier rider of the kind, nothing is known either way.
    return now.select("user_id", F.coalesce("risk", "share", F.lit(0.5)).alias("churn_risk"))
