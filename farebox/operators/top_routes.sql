-- The ten known routes with the most trips.
WITH t AS (SELECT DISTINCT * FROM trips),
a AS (SELECT route_id, count(*) AS total_trips, sum(fare_paid)::DECIMAL(18,2) AS total_revenue FROM t GROUP BY 1)
SELECT (row_number() OVER (ORDER BY a.total_trips DESC, a.route_id))::INTEGER AS rank, a.route_id, r.route_name,
       m.mode_name, a.total_trips, a.total_revenue
FROM a JOIN transit_routes r ON a.route_id = r.route_id LEFT JOIN travel_modes m ON r.mode_id = m.mode_id
ORDER BY rank LIMIT 10
