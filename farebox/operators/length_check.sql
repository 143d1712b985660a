-- Stored text values longer than their column limit.
SELECT DISTINCT * FROM (
  SELECT 'riders' AS table_name, 'length' AS rule, 'username' AS column_name, user_id::VARCHAR AS row_key FROM riders WHERE length(username) > 50
  UNION ALL SELECT 'riders' AS table_name, 'length' AS rule, 'email' AS column_name, user_id::VARCHAR AS row_key FROM riders WHERE length(email) > 100
  UNION ALL SELECT 'riders' AS table_name, 'length' AS rule, 'phone' AS column_name, user_id::VARCHAR AS row_key FROM riders WHERE length(phone) > 15
  UNION ALL SELECT 'riders' AS table_name, 'length' AS rule, 'preferred_payment_method' AS column_name, user_id::VARCHAR AS row_key FROM riders WHERE length(preferred_payment_method) > 20
  UNION ALL SELECT 'riders' AS table_name, 'length' AS rule, 'status' AS column_name, user_id::VARCHAR AS row_key FROM riders WHERE length(status) > 20
  UNION ALL SELECT 'travel_modes' AS table_name, 'length' AS rule, 'mode_name' AS column_name, mode_id::VARCHAR AS row_key FROM travel_modes WHERE length(mode_name) > 30
  UNION ALL SELECT 'transit_routes' AS table_name, 'length' AS rule, 'route_name' AS column_name, route_id::VARCHAR AS row_key FROM transit_routes WHERE length(route_name) > 100
  UNION ALL SELECT 'transit_routes' AS table_name, 'length' AS rule, 'start_location' AS column_name, route_id::VARCHAR AS row_key FROM transit_routes WHERE length(start_location) > 100
  UNION ALL SELECT 'transit_routes' AS table_name, 'length' AS rule, 'end_location' AS column_name, route_id::VARCHAR AS row_key FROM transit_routes WHERE length(end_location) > 100
  UNION ALL SELECT 'transit_routes' AS table_name, 'length' AS rule, 'status' AS column_name, route_id::VARCHAR AS row_key FROM transit_routes WHERE length(status) > 20
  UNION ALL SELECT 'transit_stations' AS table_name, 'length' AS rule, 'station_name' AS column_name, station_id::VARCHAR AS row_key FROM transit_stations WHERE length(station_name) > 100
  UNION ALL SELECT 'transit_stations' AS table_name, 'length' AS rule, 'city' AS column_name, station_id::VARCHAR AS row_key FROM transit_stations WHERE length(city) > 50
  UNION ALL SELECT 'transit_stations' AS table_name, 'length' AS rule, 'state' AS column_name, station_id::VARCHAR AS row_key FROM transit_stations WHERE length(state) > 20
  UNION ALL SELECT 'transit_stations' AS table_name, 'length' AS rule, 'zip_code' AS column_name, station_id::VARCHAR AS row_key FROM transit_stations WHERE length(zip_code) > 10
  UNION ALL SELECT 'trips' AS table_name, 'length' AS rule, 'payment_method' AS column_name, trip_id::VARCHAR AS row_key FROM trips WHERE length(payment_method) > 20
  UNION ALL SELECT 'trips' AS table_name, 'length' AS rule, 'trip_status' AS column_name, trip_id::VARCHAR AS row_key FROM trips WHERE length(trip_status) > 20
)
