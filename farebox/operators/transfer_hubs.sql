-- Stations where riders change routes within 60 minutes on the same day.
WITH t AS (SELECT DISTINCT * FROM trips),
p AS (
  SELECT user_id, route_id, end_station_id, end_time,
         lead(route_id) OVER w AS next_route_id,
         lead(start_station_id) OVER w AS next_start_station_id,
         lead(start_time) OVER w AS next_start_time
  FROM t
  WINDOW w AS (PARTITION BY user_id, trip_date ORDER BY start_time, trip_id)
),
x AS (
  SELECT * FROM p
  WHERE next_start_station_id = end_station_id AND next_route_id <> route_id
    AND date_diff('second', end_time, next_start_time) BETWEEN 0 AND 3600
),
g AS (
  SELECT end_station_id AS station_id, count(*) AS transfers, count(DISTINCT user_id) AS riders,
         count(DISTINCT (route_id, next_route_id)) AS route_pairs
  FROM x GROUP BY 1
)
SELECT g.station_id, s.station_name, s.city, g.transfers, g.riders, g.route_pairs
FROM g LEFT JOIN transit_stations s ON g.station_id = s.station_id
