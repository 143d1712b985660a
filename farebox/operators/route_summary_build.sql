-- Per-route trips, revenue, daily trip rate and busiest start hour.
WITH t AS (SELECT DISTINCT * FROM trips),
h AS (SELECT route_id, hour(start_time)::INTEGER AS hour, count(*) AS c FROM t GROUP BY 1, 2),
peak AS (
  SELECT route_id, hour FROM (
    SELECT *, row_number() OVER (PARTITION BY route_id ORDER BY c DESC, hour) AS rn FROM h
  ) WHERE rn = 1
),
agg AS (
  SELECT route_id, count(*) AS total_trips, sum(fare_paid)::DECIMAL(18,2) AS total_revenue,
         datediff('day', min(trip_date), max(trip_date)) + 1 AS days
  FROM t GROUP BY route_id
)
SELECT agg.route_id, agg.total_trips, agg.total_revenue,
       (((200 * agg.total_trips + agg.days) // (2 * agg.days)) / 100)::DECIMAL(18,2) AS avg_trips_per_day,
       peak.hour AS peak_usage_hour,
       TIMESTAMP '2024-11-15 12:00:00' AS last_updated
FROM agg JOIN peak ON agg.route_id = peak.route_id
