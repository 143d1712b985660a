-- Rider-month totals after merging trips loaded from 2024-10-01 (or with no load time) into the prior state.
WITH s AS @monthly_summary_build@,
touched AS (
  SELECT DISTINCT user_id, year(trip_date)::INTEGER AS year, month(trip_date)::INTEGER AS month
  FROM trips WHERE NOT coalesce(created_at < TIMESTAMP '2024-10-01 00:00:00', false)
)
SELECT s.user_id, s.year, s.month, s.total_trips, s.total_spent, s.total_distance, s.avg_trip_cost,
       s.most_used_mode,
       CASE WHEN touched.user_id IS NOT NULL THEN TIMESTAMP '2024-11-15 12:00:00'
            ELSE TIMESTAMP '2024-10-01 00:00:00' END AS last_updated
FROM s LEFT JOIN touched ON s.user_id = touched.user_id AND s.year = touched.year AND s.month = touched.month
