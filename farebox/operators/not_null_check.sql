-- Missing values in required columns; blank feed values count as missing.
SELECT DISTINCT * FROM (
  SELECT 'riders' AS table_name, 'not_null' AS rule, 'username' AS column_name, user_id::VARCHAR AS row_key FROM riders WHERE username IS NULL
  UNION ALL SELECT 'riders' AS table_name, 'not_null' AS rule, 'email' AS column_name, user_id::VARCHAR AS row_key FROM riders WHERE email IS NULL
  UNION ALL SELECT 'riders' AS table_name, 'not_null' AS rule, 'registration_date' AS column_name, user_id::VARCHAR AS row_key FROM riders WHERE registration_date IS NULL
  UNION ALL SELECT 'travel_modes' AS table_name, 'not_null' AS rule, 'mode_name' AS column_name, mode_id::VARCHAR AS row_key FROM travel_modes WHERE mode_name IS NULL
  UNION ALL SELECT 'travel_modes' AS table_name, 'not_null' AS rule, 'base_fare' AS column_name, mode_id::VARCHAR AS row_key FROM travel_modes WHERE base_fare IS NULL
  UNION ALL SELECT 'transit_routes' AS table_name, 'not_null' AS rule, 'route_name' AS column_name, route_id::VARCHAR AS row_key FROM transit_routes WHERE route_name IS NULL
  UNION ALL SELECT 'transit_routes' AS table_name, 'not_null' AS rule, 'start_location' AS column_name, route_id::VARCHAR AS row_key FROM transit_routes WHERE start_location IS NULL
  UNION ALL SELECT 'transit_routes' AS table_name, 'not_null' AS rule, 'end_location' AS column_name, route_id::VARCHAR AS row_key FROM transit_routes WHERE end_location IS NULL
  UNION ALL SELECT 'transit_stations' AS table_name, 'not_null' AS rule, 'station_name' AS column_name, station_id::VARCHAR AS row_key FROM transit_stations WHERE station_name IS NULL
  UNION ALL SELECT 'route_stops' AS table_name, 'not_null' AS rule, 'stop_order' AS column_name, route_id::VARCHAR || ':' || station_id::VARCHAR AS row_key FROM route_stops WHERE stop_order IS NULL
  UNION ALL SELECT 'trips' AS table_name, 'not_null' AS rule, 'user_id' AS column_name, trip_id::VARCHAR AS row_key FROM trips WHERE user_id IS NULL
  UNION ALL SELECT 'trips' AS table_name, 'not_null' AS rule, 'route_id' AS column_name, trip_id::VARCHAR AS row_key FROM trips WHERE route_id IS NULL
  UNION ALL SELECT 'trips' AS table_name, 'not_null' AS rule, 'trip_date' AS column_name, trip_id::VARCHAR AS row_key FROM trips WHERE trip_date IS NULL
  UNION ALL SELECT 'trips' AS table_name, 'not_null' AS rule, 'start_time' AS column_name, trip_id::VARCHAR AS row_key FROM trips WHERE start_time IS NULL
  UNION ALL SELECT 'trips' AS table_name, 'not_null' AS rule, 'fare_paid' AS column_name, trip_id::VARCHAR AS row_key FROM trips WHERE fare_paid IS NULL
  UNION ALL SELECT 'trip_feed', 'not_null', 'trip_id', batch_id::VARCHAR || ':' || line_no::VARCHAR FROM trip_feed WHERE trip_id IS NULL OR trim(trip_id) = ''
  UNION ALL SELECT 'trip_feed', 'not_null', 'user_id', batch_id::VARCHAR || ':' || line_no::VARCHAR FROM trip_feed WHERE user_id IS NULL OR trim(user_id) = ''
  UNION ALL SELECT 'trip_feed', 'not_null', 'route_id', batch_id::VARCHAR || ':' || line_no::VARCHAR FROM trip_feed WHERE route_id IS NULL OR trim(route_id) = ''
  UNION ALL SELECT 'trip_feed', 'not_null', 'fare_paid', batch_id::VARCHAR || ':' || line_no::VARCHAR FROM trip_feed WHERE fare_paid IS NULL OR trim(fare_paid) = ''
)
