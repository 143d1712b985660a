-- Trips, revenue, averages, riders and last trip date per transport mode.
WITH t AS (SELECT DISTINCT * FROM trips)
SELECT m.mode_name,
       count(*) AS total_trips,
       sum(t.fare_paid)::DECIMAL(18,2) AS total_revenue,
       sum(t.fare_paid)::DOUBLE / count(*) AS avg_fare,
       sum(t.distance_traveled)::DOUBLE / nullif(count(t.distance_traveled), 0) AS avg_distance,
       count(DISTINCT t.user_id) AS unique_users,
       max(t.trip_date) AS last_trip_date
FROM t
JOIN transit_routes r ON t.route_id = r.route_id
JOIN travel_modes m ON r.mode_id = m.mode_id
GROUP BY m.mode_id, m.mode_name
ORDER BY total_trips DESC, m.mode_name
