-- Rider-month totals with average cost (rounded half up) and most used mode.
WITH t AS (SELECT DISTINCT * FROM trips),
tm AS (
  SELECT t.*, m.mode_name
  FROM t
  LEFT JOIN transit_routes r ON t.route_id = r.route_id
  LEFT JOIN travel_modes m ON r.mode_id = m.mode_id
),
agg AS (
  SELECT user_id,
         year(trip_date)::INTEGER AS year,
         month(trip_date)::INTEGER AS month,
         count(*) AS total_trips,
         sum(fare_paid)::DECIMAL(18,2) AS total_spent,
         sum(coalesce(distance_traveled, 0))::DECIMAL(18,2) AS total_distance
  FROM tm GROUP BY 1, 2, 3
),
mc AS (
  SELECT user_id, year(trip_date)::INTEGER AS year, month(trip_date)::INTEGER AS month,
         mode_name, count(*) AS c
  FROM tm WHERE mode_name IS NOT NULL GROUP BY 1, 2, 3, 4
),
best AS (
  SELECT user_id, year, month, mode_name FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, year, month ORDER BY c DESC, mode_name) AS rn FROM mc
  ) WHERE rn = 1
)
SELECT agg.user_id, agg.year, agg.month, agg.total_trips, agg.total_spent, agg.total_distance,
       (((2 * (agg.total_spent * 100)::BIGINT + agg.total_trips) // (2 * agg.total_trips)) / 100)::DECIMAL(6,2)
         AS avg_trip_cost,
       best.mode_name AS most_used_mode,
       TIMESTAMP '2024-11-15 12:00:00' AS last_updated
FROM agg LEFT JOIN best
  ON agg.user_id = best.user_id AND agg.year = best.year AND agg.month = best.month
