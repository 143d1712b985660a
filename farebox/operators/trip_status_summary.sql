-- Trips and revenue per month and stored trip status.
WITH t AS (SELECT DISTINCT * FROM trips)
SELECT date_trunc('month', trip_date)::DATE AS month, trip_status, count(*) AS trips,
       sum(fare_paid)::DECIMAL(18,2) AS revenue
FROM t GROUP BY 1, 2
