-- Busiest start hour per route; ties go to the lowest hour.
WITH t AS (SELECT DISTINCT * FROM trips),
h AS (SELECT route_id, hour(start_time)::INTEGER AS hour, count(*) AS c FROM t GROUP BY 1, 2)
SELECT route_id, hour AS peak_usage_hour, c AS peak_trips FROM (
  SELECT *, row_number() OVER (PARTITION BY route_id ORDER BY c DESC, hour) AS rn FROM h
) WHERE rn = 1
