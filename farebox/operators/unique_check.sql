-- Rows sharing a key that must be unique, and feed trip ids repeated in a batch or already stored.
WITH f AS (
  SELECT batch_id, line_no, trim(trip_id) AS v,
         CASE WHEN regexp_full_match(trim(trip_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(trip_id) AS BIGINT) END AS id
  FROM trip_feed WHERE trim(trip_id) <> ''
),
fk AS (SELECT *, v AS k FROM f)
SELECT DISTINCT * FROM (
  SELECT 'riders' AS table_name, 'unique' AS rule, 'user_id' AS column_name, user_id::VARCHAR AS row_key
  FROM riders WHERE user_id IN (SELECT user_id FROM riders GROUP BY 1 HAVING count(*) > 1)
  UNION ALL
  SELECT 'riders', 'unique', 'username', user_id::VARCHAR
  FROM riders WHERE username IN (SELECT username FROM riders WHERE username IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL
  SELECT 'riders', 'unique', 'email', user_id::VARCHAR
  FROM riders WHERE email IN (SELECT email FROM riders WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL
  SELECT 'travel_modes', 'unique', 'mode_id', mode_id::VARCHAR
  FROM travel_modes WHERE mode_id IN (SELECT mode_id FROM travel_modes GROUP BY 1 HAVING count(*) > 1)
  UNION ALL
  SELECT 'travel_modes', 'unique', 'mode_name', mode_id::VARCHAR
  FROM travel_modes WHERE mode_name IN (SELECT mode_name FROM travel_modes GROUP BY 1 HAVING count(*) > 1)
  UNION ALL
  SELECT 'transit_routes', 'unique', 'route_id', route_id::VARCHAR
  FROM transit_routes WHERE route_id IN (SELECT route_id FROM transit_routes GROUP BY 1 HAVING count(*) > 1)
  UNION ALL
  SELECT 'transit_stations', 'unique', 'station_id', station_id::VARCHAR
  FROM transit_stations WHERE station_id IN (SELECT station_id FROM transit_stations GROUP BY 1 HAVING count(*) > 1)
  UNION ALL
  SELECT 'route_stops', 'unique', 'route_id,station_id', s.route_id::VARCHAR || ':' || s.station_id::VARCHAR
  FROM route_stops s JOIN (
    SELECT route_id, station_id FROM route_stops GROUP BY 1, 2 HAVING count(*) > 1
  ) d ON s.route_id = d.route_id AND s.station_id = d.station_id
  UNION ALL
  SELECT 'trips', 'unique', 'trip_id', trip_id::VARCHAR
  FROM trips WHERE trip_id IN (SELECT trip_id FROM trips GROUP BY 1 HAVING count(*) > 1)
  UNION ALL
  SELECT 'trip_feed', 'unique', 'trip_id', fk.batch_id::VARCHAR || ':' || fk.line_no::VARCHAR
  FROM fk JOIN (SELECT batch_id, k FROM fk GROUP BY 1, 2 HAVING count(*) > 1) d
    ON fk.batch_id = d.batch_id AND fk.k = d.k
  UNION ALL
  SELECT 'trip_feed', 'unique', 'trip_id', batch_id::VARCHAR || ':' || line_no::VARCHAR
  FROM fk WHERE id IN (SELECT trip_id FROM trips)
)
