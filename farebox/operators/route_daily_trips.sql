-- Trips, revenue and riders per route and day.
WITH t AS (SELECT DISTINCT * FROM trips)
SELECT route_id, trip_date, count(*) AS trips, sum(fare_paid)::DECIMAL(18,2) AS revenue,
       count(DISTINCT user_id) AS riders
FROM t GROUP BY 1, 2
