-- Fare per mile travelled by known mode over trips with a positive distance.
WITH t AS (SELECT DISTINCT * FROM trips)
SELECT m.mode_name, count(*) AS measured_trips, sum(t.fare_paid)::DECIMAL(18,2) AS fare_sum,
       sum(t.distance_traveled)::DECIMAL(18,2) AS distance_sum,
       sum(t.fare_paid)::DOUBLE / sum(t.distance_traveled)::DOUBLE AS cost_per_mile
FROM t JOIN transit_routes r ON t.route_id = r.route_id JOIN travel_modes m ON r.mode_id = m.mode_id
WHERE t.distance_traveled > 0
GROUP BY m.mode_id, m.mode_name
