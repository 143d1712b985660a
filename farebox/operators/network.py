"""Where stations lie and how full routes are between them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.joins import distinct_trips, join_small

EARTH_RADIUS_M = 6_371_000.0


def _distance(a: str, b: str) -> Column:
    """Great-circle distance in metres between the points of two aliased tables (lat and lon in radians)."""
    across = F.pow(F.sin((F.col(f"{b}.lat") - F.col(f"{a}.lat")) / 2), F.lit(2.0))
    along = F.pow(F.sin((F.col(f"{b}.lon") - F.col(f"{a}.lon")) / 2), F.lit(2.0)) * (F.cos(f"{a}.lat") * F.cos(f"{b}.lat"))
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(across + along, F.lit(1.0))))


def nearby_stations(stations: DataFrame, route_stops: DataFrame, radius_m: float = 1000.0) -> DataFrame:
    """Ordered pairs of different stations at most ``radius_m`` apart, with their distance and whether a route serves both.

    Stations are put into cubes around the globe whose edge is the longest
    straight line between stations that near, so that a station's
    neighbours lie in its own or an adjoining cube.  In space there is no
    180th meridian and no pole to mind, and only stations of adjoining
    cubes are compared.  Stations without a place are left out."""
    edge = max(2 * EARTH_RADIUS_M * math.sin(min(radius_m / (2 * EARTH_RADIUS_M), math.pi / 2)), 1.0) * 1.000001
    places = stations.where("latitude is not null and longitude is not null").select(
        "station_id", F.radians(F.col("latitude").cast("double")).alias("lat"), F.radians(F.col("longitude").cast("double")).alias("lon")
    )
    in_space = (F.cos("lat") * F.cos("lon"), F.cos("lat") * F.sin("lon"), F.sin("lat"))
    cubes = places.withColumns({axis: F.floor(value * EARTH_RADIUS_M / edge) for axis, value in zip("xyz", in_space)})
    reached = cubes
    for axis in "xyz":
        reached = reached.withColumn(axis, F.explode(F.array(*(F.col(axis) + step for step in (-1, 0, 1)))))
    a, b = reached.alias("a"), cubes.alias("b")
    same_cube = [F.col(f"a.{axis}") == F.col(f"b.{axis}") for axis in "xyz"]
    pairs = a.join(b, [*same_cube, F.col("a.station_id") != F.col("b.station_id")]).select(
        F.col("a.station_id").alias("station_id"), F.col("b.station_id").alias("nearby_station_id"), _distance("a", "b").alias("distance_m")
    )
    pairs = pairs.where(F.col("distance_m") <= radius_m)

    stops = route_stops.select("route_id", "station_id").distinct()
    other_stops = stops.withColumnRenamed("station_id", "nearby_station_id")
    linked = pairs.join(stops, "station_id").join(other_stops, ["route_id", "nearby_station_id"], "left_semi")
    linked = linked.select("station_id", "nearby_station_id").distinct().withColumn("same_route", F.lit(True))
    return pairs.join(linked, ["station_id", "nearby_station_id"], "left").select(
        "station_id", "nearby_station_id", "distance_m", F.coalesce("same_route", F.lit(False)).alias("same_route")
    )


def route_segment_loads(trips: DataFrame, route_stops: DataFrame) -> DataFrame:
    """Trips between neighbouring stops of each route, in both directions, with the busiest hour.

    A trip adds one where it boards and takes one off where it leaves;
    summed along the route, these changes give the load of every segment.
    So a trip costs two rows however far it goes, and trips of the same
    stations and hour are counted before that.  Trips between other than
    two different stops of their route count nowhere.  Segments without
    trips have no busiest hour."""
    along = Window.partitionBy("route_id").orderBy("stop_order", "station_id")
    once = route_stops.groupBy("route_id", "station_id").agg(F.min("stop_order").alias("stop_order"))
    stops = once.select("route_id", "station_id", F.row_number().over(along).alias("place"), F.lead("station_id").over(along).alias("next_id"))

    rides = distinct_trips(trips, "route_id", "start_station_id", "end_station_id", "start_time")
    hour = F.hour("start_time").cast("int").alias("hour")
    rides = rides.groupBy("route_id", "start_station_id", "end_station_id", hour).agg(F.count(F.lit(1)).alias("n"))
    for side in ("start", "end"):
        rides = join_small(rides, stops.select("route_id", F.col("station_id").alias(f"{side}_station_id"), F.col("place").alias(f"{side}_place")), ["route_id", f"{side}_station_id"])
    rides = rides.where("start_place != end_place").withColumn("forward", F.col("start_place") < F.col("end_place"))
    first, last = F.least("start_place", "end_place"), F.greatest("start_place", "end_place")
    changes = F.array(F.struct(first.alias("place"), F.col("n").alias("change")), F.struct(last.alias("place"), (-F.col("n")).alias("change")))
    changes = rides.select("route_id", "forward", "hour", F.explode(changes).alias("c")).groupBy("route_id", "forward", "hour", "c.place").agg(F.sum("c.change").alias("change"))

    # Segments times hours: bounded by the network, whatever the number of trips.
    segments = stops.where("next_id is not null").withColumn("forward", F.explode(F.array(F.lit(True), F.lit(False))))
    hours = changes.select("route_id", "forward", "hour").distinct()
    grid = segments.join(hours, ["route_id", "forward"]).join(changes, ["route_id", "forward", "hour", "place"], "left")
    so_far = Window.partitionBy("route_id", "forward", "hour").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    loads = grid.withColumn("load", F.coalesce(F.sum("change").over(so_far), F.lit(0))).where("load > 0")
    busiest = F.max(F.struct("load", (-F.col("hour")).alias("early")))
    totals = loads.groupBy("route_id", "forward", "place").agg(F.sum("load").alias("trips"), busiest.alias("peak"))
    return segments.join(totals, ["route_id", "forward", "place"], "left").select(
        "route_id",
        F.when(F.col("forward"), F.col("station_id")).otherwise(F.col("next_id")).alias("from_station_id"),
        F.when(F.col("forward"), F.col("next_id")).otherwise(F.col("station_id")).alias("to_station_id"),
        F.coalesce("trips", F.lit(0)).alias("trips"),
        (-F.col("peak.early")).alias("peak_hour"),
        F.coalesce("peak.load", F.lit(0)).alias("peak_trips"),
    )
