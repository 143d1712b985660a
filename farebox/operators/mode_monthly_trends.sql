-- Trips, revenue, average fare and riders per known mode and month.
WITH t AS (SELECT DISTINCT * FROM trips)
SELECT m.mode_name, date_trunc('month', t.trip_date)::DATE AS month, count(*) AS trips,
       sum(t.fare_paid)::DECIMAL(18,2) AS revenue, sum(t.fare_paid)::DOUBLE / count(*) AS avg_fare,
       count(DISTINCT t.user_id) AS riders
FROM t JOIN transit_routes r ON t.route_id = r.route_id JOIN travel_modes m ON r.mode_id = m.mode_id
GROUP BY m.mode_id, m.mode_name, 2
