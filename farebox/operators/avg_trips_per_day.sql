-- Daily trip rate per route over its first to last trip date.
WITH t AS (SELECT DISTINCT * FROM trips),
agg AS (
  SELECT route_id, min(trip_date) AS first_trip_date, max(trip_date) AS last_trip_date, count(*) AS total_trips
  FROM t GROUP BY route_id
)
SELECT route_id, first_trip_date, last_trip_date, total_trips,
       (((200 * total_trips + (datediff('day', first_trip_date, last_trip_date) + 1))
         // (2 * (datediff('day', first_trip_date, last_trip_date) + 1))) / 100)::DECIMAL(18,2) AS avg_trips_per_day
FROM agg
