-- Monthly boardings and alightings per station.
WITH t AS (SELECT DISTINCT * FROM trips),
e AS (
  SELECT start_station_id AS station_id, trip_date, 1 AS b, 0 AS a FROM t WHERE start_station_id IS NOT NULL
  UNION ALL
  SELECT end_station_id, trip_date, 0, 1 FROM t WHERE end_station_id IS NOT NULL
),
g AS (
  SELECT station_id, date_trunc('month', trip_date)::DATE AS month, sum(b)::BIGINT AS boardings,
         sum(a)::BIGINT AS alightings
  FROM e GROUP BY 1, 2
)
SELECT g.station_id, g.month, s.station_name, s.city, g.boardings, g.alightings
FROM g LEFT JOIN transit_stations s ON g.station_id = s.station_id
