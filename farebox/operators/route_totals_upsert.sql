-- Route trip counts and revenue after merging trips loaded from 2024-10-01 (or with no load time).
WITH s AS @route_summary_build@,
touched AS (
  SELECT DISTINCT route_id FROM trips WHERE NOT coalesce(created_at < TIMESTAMP '2024-10-01 00:00:00', false)
)
SELECT s.route_id, s.total_trips, s.total_revenue,
       CASE WHEN touched.route_id IS NOT NULL THEN TIMESTAMP '2024-11-15 12:00:00'
            ELSE TIMESTAMP '2024-10-01 00:00:00' END AS last_updated
FROM s LEFT JOIN touched ON s.route_id = touched.route_id
