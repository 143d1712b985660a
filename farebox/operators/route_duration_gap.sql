-- Mean measured trip minutes per known route against its scheduled minutes.
WITH t AS (SELECT DISTINCT * FROM trips WHERE end_time IS NOT NULL AND end_time >= start_time),
a AS (
  SELECT route_id, count(*) AS measured_trips,
         sum(date_diff('microsecond', start_time, end_time))::DOUBLE / count(*)::DOUBLE / 60000000.0 AS avg_minutes
  FROM t GROUP BY route_id
)
SELECT a.route_id, a.measured_trips, a.avg_minutes, r.estimated_duration_minutes,
       a.avg_minutes - r.estimated_duration_minutes::DOUBLE AS gap_minutes
FROM a JOIN transit_routes r ON a.route_id = r.route_id
