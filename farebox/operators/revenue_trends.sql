-- Monthly trips, revenue, riders and distance over the six months before 2024-11-15.
WITH t AS (
  SELECT DISTINCT * FROM trips
  WHERE trip_date >= (DATE '2024-11-15' - INTERVAL 6 MONTH)::DATE
)
SELECT date_trunc('month', trip_date)::DATE AS month,
       count(*) AS total_trips,
       sum(fare_paid)::DECIMAL(18,2) AS total_revenue,
       sum(fare_paid)::DOUBLE / count(*) AS avg_fare,
       count(DISTINCT user_id) AS unique_users,
       sum(distance_traveled)::DECIMAL(18,2) AS total_distance
FROM t
GROUP BY 1
ORDER BY month
