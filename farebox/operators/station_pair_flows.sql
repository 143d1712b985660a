-- Trips, riders, revenue and distance between each ordered pair of stations.
WITH t AS (SELECT DISTINCT * FROM trips WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL),
a AS (
  SELECT start_station_id, end_station_id, count(*) AS trips, count(DISTINCT user_id) AS riders,
         sum(fare_paid)::DECIMAL(18,2) AS revenue,
         sum(distance_traveled)::DOUBLE / nullif(count(distance_traveled), 0) AS avg_distance
  FROM t GROUP BY 1, 2
)
SELECT a.start_station_id, a.end_station_id, s1.station_name AS start_station, s2.station_name AS end_station,
       a.trips, a.riders, a.revenue, a.avg_distance
FROM a LEFT JOIN transit_stations s1 ON a.start_station_id = s1.station_id
LEFT JOIN transit_stations s2 ON a.end_station_id = s2.station_id
