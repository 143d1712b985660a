-- Status values outside their allowed lists; feed values are trimmed first.
SELECT DISTINCT * FROM (
  SELECT 'riders' AS table_name, 'domain' AS rule, 'status' AS column_name, user_id::VARCHAR AS row_key
  FROM riders WHERE status IS NOT NULL AND status NOT IN ('active', 'suspended', 'inactive')
  UNION ALL
  SELECT 'transit_routes', 'domain', 'status', route_id::VARCHAR
  FROM transit_routes WHERE status IS NOT NULL AND status NOT IN ('active', 'maintenance', 'discontinued')
  UNION ALL
  SELECT 'trips', 'domain', 'trip_status', trip_id::VARCHAR
  FROM trips WHERE trip_status IS NOT NULL AND trip_status NOT IN ('completed', 'cancelled', 'in_progress')
  UNION ALL
  SELECT 'trip_feed', 'domain', 'trip_status', batch_id::VARCHAR || ':' || line_no::VARCHAR
  FROM trip_feed WHERE trim(trip_status) <> '' AND trim(trip_status) NOT IN ('completed', 'cancelled', 'in_progress')
)
