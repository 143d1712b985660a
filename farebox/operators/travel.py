"""How riders travel: whole journeys of several rides, and the fastest way between stations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.joins import distinct_trips
from farebox.functions.measures import total
from farebox.session import work_dir


def _highest_so_far(rides: DataFrame, value: Column, name: str, with_own: bool) -> DataFrame:
    """Add the highest ``value`` of the rider's rides up to each one, in order of start_time and trip_id.

    Only the rides of one rider and day are ordered in one task.  Earlier
    days come in as one row each, so an account that many people share
    holds up no task."""
    that_day = Window.partitionBy("user_id", "day").orderBy("start_time", "trip_id").rowsBetween(Window.unboundedPreceding, 0 if with_own else -1)
    days_before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rides.groupBy("user_id", "day").agg(F.max(value).alias("_highest"))
    days = days.select("user_id", "day", F.max("_highest").over(days_before).alias("_before"))
    return rides.join(days, ["user_id", "day"]).withColumn(name, F.greatest("_before", F.max(value).over(that_day))).drop("_before")


def linked_journeys(trips: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Join each rider's successive rides into journeys.

    A ride continues the journey if it starts at most ``gap_minutes`` after
    the latest end of the rider's earlier rides; midnight ends none.  A ride
    without a usable end_time ends when it starts.  Returns one row per
    journey with its first and last station, its routes in order, the
    number of rides and their fares."""
    rides = distinct_trips(trips, "user_id", "route_id", "start_station_id", "end_station_id", "start_time", "end_time", "fare_paid")
    ended = F.when(F.col("end_time") >= F.col("start_time"), F.col("end_time")).otherwise(F.col("start_time"))
    rides = rides.withColumns({"day": F.to_date("start_time"), "ended": ended, "place": F.struct("start_time", "trip_id")})
    rides = _highest_so_far(rides, F.col("ended"), "ended_before", with_own=False)
    continues = F.timestamp_diff("MICROSECOND", F.col("ended_before"), F.col("start_time")) <= gap_minutes * 60_000_000
    rides = rides.withColumn("opening", F.when(~F.coalesce(continues, F.lit(False)), F.col("place")))
    journeys = _highest_so_far(rides, F.col("opening"), "first", with_own=True).groupBy("user_id", "first").agg(
        F.max("ended").alias("ended_at"),
        F.min_by("start_station_id", "place").alias("start_station_id"),
        F.max_by("end_station_id", "place").alias("end_station_id"),
        F.array_sort(F.collect_list(F.struct("start_time", "trip_id", "route_id"))).getField("route_id").alias("route_ids"),
        F.count(F.lit(1)).alias("rides"),
        total("fare_paid").alias("fare"),
    )
    return journeys.select(
        F.col("first.trip_id").alias("first_trip_id"), "user_id", F.col("first.start_time").alias("started_at"),
        "ended_at", "start_station_id", "end_station_id", "route_ids", "rides", "fare",
    )


def ride_times(trips: DataFrame) -> DataFrame:
    """Mean minutes from one station to another over all past trips between them."""
    rides = distinct_trips(trips, "start_station_id", "end_station_id", "start_time", "end_time")
    rides = rides.where("start_station_id != end_station_id and end_time >= start_time")
    micros = F.sum(F.timestamp_diff("MICROSECOND", F.col("start_time"), F.col("end_time")))
    return rides.groupBy("start_station_id", "end_station_id").agg((micros / F.count(F.lit(1)) / 60_000_000).alias("ride_minutes"))


def busiest_station(trips: DataFrame) -> int | None:
    """The station where most trips start, the lowest on ties."""
    starts = distinct_trips(trips, "start_station_id").where("start_station_id is not null").groupBy("start_station_id").count()
    top = starts.orderBy(F.desc("count"), "start_station_id").first()
    return top and top["start_station_id"]


def fastest_connections(trips: DataFrame, from_station_id: int | None = None, change_minutes: int = 5) -> DataFrame:
    """Fastest way from one station (by default the busiest) to every other one that can be reached.

    Each round rides on from the stations that were reached faster than
    before, until none is; so the rounds are as many as the rides of the
    longest fastest way.  All stations are worked on at once, and each
    round is checkpointed."""
    spark = trips.sparkSession
    work_dir(spark)
    start = busiest_station(trips) if from_station_id is None else from_station_id
    rides = ride_times(trips).checkpoint()
    schema = "station_id bigint, minutes double, stations array<bigint>"
    best = spark.createDataFrame([] if start is None else [(start, 0.0, [start])], schema)
    reached = best
    while not reached.isEmpty():
        onward = reached.join(rides, F.col("station_id") == F.col("start_station_id")).select(
            F.col("end_station_id").alias("station_id"),
            (F.col("minutes") + F.col("ride_minutes") + F.when(F.size("stations") > 1, change_minutes).otherwise(0)).alias("minutes"),
            F.concat("stations", F.array("end_station_id")).alias("stations"),
        )
        fastest = onward.groupBy("station_id").agg(F.min(F.struct("minutes", "stations")).alias("way")).select("station_id", "way.*")
        known = best.select("station_id", F.col("minutes").alias("known_minutes"))
        faster = fastest.join(known, "station_id", "left").where("known_minutes is null or minutes < known_minutes")
        reached = faster.drop("known_minutes").checkpoint()
        best = best.join(reached, "station_id", "left_anti").unionByName(reached).checkpoint()
    return best.where(F.col("station_id") != F.lit(start))
