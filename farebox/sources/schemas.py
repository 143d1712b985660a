"""Schemas and declarative column rules of the transit tables.

Every table is read with an explicit ``StructType`` so that nothing is
inferred.  The rules below (required columns, text limits, allowed values,
unique keys, references and defaults) are the table definitions of the
fare-tracking schema; the quality checks and the feed ingestion read them
from here instead of hard-coding them.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DATE = T.DateType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(6, 2)
TOTAL = T.DecimalType(18, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TRAVEL_MODES = _struct(
    ("mode_id", LONG),
    ("mode_name", STR),
    ("base_fare", T.DecimalType(5, 2)),
    ("fare_per_mile", T.DecimalType(4, 2)),
    ("description", STR),
)

TRANSIT_ROUTES = _struct(
    ("route_id", LONG),
    ("route_name", STR),
    ("mode_id", LONG),
    ("start_location", STR),
    ("end_location", STR),
    ("distance_miles", T.DecimalType(6, 2)),
    ("estimated_duration_minutes", INT),
    ("status", STR),
)

TRANSIT_STATIONS = _struct(
    ("station_id", LONG),
    ("station_name", STR),
    ("latitude", T.DecimalType(10, 8)),
    ("longitude", T.DecimalType(11, 8)),
    ("address", STR),
    ("city", STR),
    ("state", STR),
    ("zip_code", STR),
)

ROUTE_STOPS = _struct(
    ("route_id", LONG),
    ("station_id", LONG),
    ("stop_order", INT),
)

RIDERS = _struct(
    ("user_id", LONG),
    ("username", STR),
    ("email", STR),
    ("phone", STR),
    ("registration_date", DATE),
    ("date_of_birth", DATE),
    ("preferred_payment_method", STR),
    ("status", STR),
)

TRIPS = _struct(
    ("trip_id", LONG),
    ("user_id", LONG),
    ("route_id", LONG),
    ("start_station_id", LONG),
    ("end_station_id", LONG),
    ("trip_date", DATE),
    ("start_time", TS),
    ("end_time", TS),
    ("fare_paid", MONEY),
    ("payment_method", STR),
    ("trip_status", STR),
    ("distance_traveled", MONEY),
    ("created_at", TS),
)

# The twelve trip fields an inbound feed line carries, in order.
FEED_TRIP_FIELDS = [
    "trip_id",
    "user_id",
    "route_id",
    "start_station_id",
    "end_station_id",
    "trip_date",
    "start_time",
    "end_time",
    "fare_paid",
    "payment_method",
    "trip_status",
    "distance_traveled",
]

# Inbound feed lines: envelope columns, then every trip field as raw text.
TRIP_FEED = T.StructType(
    [
        T.StructField("batch_id", LONG, True),
        T.StructField("line_no", INT, True),
        T.StructField("received_at", TS, True),
        T.StructField("source_file", STR, True),
    ]
    + [T.StructField(name, STR, True) for name in FEED_TRIP_FIELDS]
)

USER_MONTHLY_SUMMARIES = _struct(
    ("user_id", LONG),
    ("year", INT),
    ("month", INT),
    ("total_trips", LONG),
    ("total_spent", TOTAL),
    ("total_distance", TOTAL),
    ("avg_trip_cost", MONEY),
    ("most_used_mode", STR),
    ("last_updated", TS),
)

ROUTE_ANALYTICS = _struct(
    ("route_id", LONG),
    ("total_trips", LONG),
    ("total_revenue", TOTAL),
    ("avg_trips_per_day", TOTAL),
    ("peak_usage_hour", INT),
    ("last_updated", TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "travel_modes": TRAVEL_MODES,
    "transit_routes": TRANSIT_ROUTES,
    "transit_stations": TRANSIT_STATIONS,
    "route_stops": ROUTE_STOPS,
    "riders": RIDERS,
    "trips": TRIPS,
    "trip_feed": TRIP_FEED,
}

# Required (NOT NULL) columns that are not keys.  For the feed, a value that
# is NULL, empty or spaces only counts as missing; feed columns that have a
# default are not listed.
REQUIRED: dict[str, list[str]] = {
    "riders": ["username", "email", "registration_date"],
    "travel_modes": ["mode_name", "base_fare"],
    "transit_routes": ["route_name", "start_location", "end_location"],
    "transit_stations": ["station_name"],
    "route_stops": ["stop_order"],
    "trips": ["user_id", "route_id", "trip_date", "start_time", "fare_paid"],
    "trip_feed": ["trip_id", "user_id", "route_id", "fare_paid"],
}

# Text length limits (VARCHAR sizes), counted in characters.
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "riders": {
        "username": 50,
        "email": 100,
        "phone": 15,
        "preferred_payment_method": 20,
        "status": 20,
    },
    "travel_modes": {"mode_name": 30},
    "transit_routes": {
        "route_name": 100,
        "start_location": 100,
        "end_location": 100,
        "status": 20,
    },
    "transit_stations": {
        "station_name": 100,
        "city": 50,
        "state": 20,
        "zip_code": 10,
    },
    "trips": {"payment_method": 20, "trip_status": 20},
    "trip_feed": {"payment_method": 20, "trip_status": 20},
}

# Allowed values (CHECK ... IN lists); matching is exact and case-sensitive.
RIDER_STATUSES = ["active", "suspended", "inactive"]
ROUTE_STATUSES = ["active", "maintenance", "discontinued"]
TRIP_STATUSES = ["completed", "cancelled", "in_progress"]

DOMAINS: dict[str, dict[str, list[str]]] = {
    "riders": {"status": RIDER_STATUSES},
    "transit_routes": {"status": ROUTE_STATUSES},
    "trips": {"trip_status": TRIP_STATUSES},
    "trip_feed": {"trip_status": TRIP_STATUSES},
}

# Keys that must be unique (primary keys and UNIQUE constraints).
UNIQUE_KEYS: dict[str, list[list[str]]] = {
    "riders": [["user_id"], ["username"], ["email"]],
    "travel_modes": [["mode_id"], ["mode_name"]],
    "transit_routes": [["route_id"]],
    "transit_stations": [["station_id"]],
    "route_stops": [["route_id", "station_id"]],
    "trips": [["trip_id"]],
}

# References: (table, column) -> (parent table, parent key).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("transit_routes", "mode_id", "travel_modes", "mode_id"),
    ("route_stops", "route_id", "transit_routes", "route_id"),
    ("route_stops", "station_id", "transit_stations", "station_id"),
    ("trips", "user_id", "riders", "user_id"),
    ("trips", "route_id", "transit_routes", "route_id"),
    ("trips", "start_station_id", "transit_stations", "station_id"),
    ("trips", "end_station_id", "transit_stations", "station_id"),
    ("trip_feed", "user_id", "riders", "user_id"),
    ("trip_feed", "route_id", "transit_routes", "route_id"),
    ("trip_feed", "start_station_id", "transit_stations", "station_id"),
    ("trip_feed", "end_station_id", "transit_stations", "station_id"),
]

# Column defaults of the trips table used when a feed value is omitted.
TRIP_DEFAULT_PAYMENT_METHOD = "card"
TRIP_DEFAULT_STATUS = "completed"

# Column defaults applied when an inserted row set lacks the column.  "today"
# and "now" stand for the load's date and time; other values are literals.
DEFAULTS: dict[str, dict[str, object]] = {
    "riders": {"registration_date": "today", "preferred_payment_method": "card", "status": "active"},
    "transit_routes": {"status": "active"},
    "trips": {
        "trip_date": "today",
        "start_time": "now",
        "payment_method": TRIP_DEFAULT_PAYMENT_METHOD,
        "trip_status": TRIP_DEFAULT_STATUS,
        "created_at": "now",
    },
}


def row_key_columns(table: str) -> list[str]:
    """Columns whose text identifies a row in check results."""
    if table == "trip_feed":
        return ["batch_id", "line_no"]
    if table == "route_stops":
        return ["route_id", "station_id"]
    return [SCHEMAS[table].fieldNames()[0]]
