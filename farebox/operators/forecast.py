"""Forecasts of daily trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.calendar import as_date
from farebox.functions.joins import distinct_trips

#: Last day of the history that forecasts start from by default.
DEFAULT_FORECAST_AS_OF = dt.date(2024, 10, 18)
WEEKS = 8
#: A route's own weekday pattern counts as much as this many weeks of the whole network's.
NETWORK_WEEKS = 24


def route_demand_forecast(trips: DataFrame, as_of: dt.date | str | None = None, days: int = 28) -> DataFrame:
    """Expected trips per route and day for the ``days`` days after ``as_of``.

    The last ``WEEKS`` weeks give each route's daily level, days without
    trips counting as 0.  Its weekday pattern is a weighted mean of its own
    and the network's: a route has only ``WEEKS`` days of each weekday, too
    few to tell its habits from chance, and the network's pattern steadies
    them.  Routes that once had trips but none lately are expected to have
    none.  Later trips change nothing."""
    day = as_date(as_of) if as_of is not None else DEFAULT_FORECAST_AS_OF
    known = trips.where(F.col("trip_date") <= F.lit(day))
    routes = known.select("route_id").distinct()
    recent = distinct_trips(known.where(F.col("trip_date") > F.lit(day - dt.timedelta(weeks=WEEKS))), "route_id", "trip_date")
    by_weekday = recent.groupBy("route_id", F.dayofweek("trip_date").alias("weekday")).agg(F.count(F.lit(1)).alias("n"))
    levels = by_weekday.groupBy("route_id").agg(F.sum("n").alias("route_n"))
    network = by_weekday.groupBy("weekday").agg(F.sum("n").alias("weekday_n"))

    ahead = F.explode(F.sequence(F.lit(day + dt.timedelta(days=1)), F.lit(day + dt.timedelta(days=days)))).alias("day")
    wanted = routes.select("route_id", ahead).withColumn("weekday", F.dayofweek("day"))
    week = Window.partitionBy(F.lit(0))  # seven rows at most
    shares = network.select("weekday", (F.col("weekday_n") / F.sum("weekday_n").over(week)).alias("share"))
    joined = wanted.join(by_weekday, ["route_id", "weekday"], "left").join(levels, "route_id", "left").join(F.broadcast(shares), "weekday", "left")
    own, usual = F.coalesce("n", F.lit(0)), F.coalesce(F.col("route_n") * F.col("share"), F.lit(0.0))
    expected = (own * WEEKS + usual * NETWORK_WEEKS) / (WEEKS * (WEEKS + NETWORK_WEEKS))
    return joined.select("route_id", "day", expected.cast("double").alias("expected_trips"))
