-- References to riders, routes, stations or modes that do not exist.
WITH f AS (
  SELECT batch_id::VARCHAR || ':' || line_no::VARCHAR AS row_key,
         CASE WHEN regexp_full_match(trim(user_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(user_id) AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(trim(route_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(route_id) AS BIGINT) END AS route_id,
         CASE WHEN regexp_full_match(trim(start_station_id), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(start_station_id) AS BIGINT) END AS start_station_id,
         CASE WHEN regexp_full_match(trim(end_station_id), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(end_station_id) AS BIGINT) END AS end_station_id
  FROM trip_feed
)
SELECT DISTINCT * FROM (
  SELECT 'transit_routes' AS table_name, 'foreign_key' AS rule, 'mode_id' AS column_name, route_id::VARCHAR AS row_key
  FROM transit_routes WHERE mode_id IS NOT NULL AND mode_id NOT IN (SELECT mode_id FROM travel_modes)
  UNION ALL
  SELECT 'route_stops', 'foreign_key', 'route_id', route_id::VARCHAR || ':' || station_id::VARCHAR
  FROM route_stops WHERE route_id IS NOT NULL AND route_id NOT IN (SELECT route_id FROM transit_routes)
  UNION ALL
  SELECT 'route_stops', 'foreign_key', 'station_id', route_id::VARCHAR || ':' || station_id::VARCHAR
  FROM route_stops WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT station_id FROM transit_stations)
  UNION ALL
  SELECT 'trips', 'foreign_key', 'user_id', trip_id::VARCHAR
  FROM trips WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM riders)
  UNION ALL
  SELECT 'trips', 'foreign_key', 'route_id', trip_id::VARCHAR
  FROM trips WHERE route_id IS NOT NULL AND route_id NOT IN (SELECT route_id FROM transit_routes)
  UNION ALL
  SELECT 'trips', 'foreign_key', 'start_station_id', trip_id::VARCHAR
  FROM trips WHERE start_station_id IS NOT NULL AND start_station_id NOT IN (SELECT station_id FROM transit_stations)
  UNION ALL
  SELECT 'trips', 'foreign_key', 'end_station_id', trip_id::VARCHAR
  FROM trips WHERE end_station_id IS NOT NULL AND end_station_id NOT IN (SELECT station_id FROM transit_stations)
  UNION ALL
  SELECT 'trip_feed', 'foreign_key', 'user_id', row_key FROM f
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM riders)
  UNION ALL
  SELECT 'trip_feed', 'foreign_key', 'route_id', row_key FROM f
  WHERE route_id IS NOT NULL AND route_id NOT IN (SELECT route_id FROM transit_routes)
  UNION ALL
  SELECT 'trip_feed', 'foreign_key', 'start_station_id', row_key FROM f
  WHERE start_station_id IS NOT NULL AND start_station_id NOT IN (SELECT station_id FROM transit_stations)
  UNION ALL
  SELECT 'trip_feed', 'foreign_key', 'end_station_id', row_key FROM f
  WHERE end_station_id IS NOT NULL AND end_station_id NOT IN (SELECT station_id FROM transit_stations)
)
