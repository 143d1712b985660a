-- Trips and revenue per start hour and weekday over the six months before 2024-11-15.
WITH t AS (
  SELECT DISTINCT * FROM trips
  WHERE trip_date >= (DATE '2024-11-15' - INTERVAL 6 MONTH)::DATE
)
SELECT hour(start_time)::INTEGER AS hour_of_day,
       dayofweek(trip_date)::INTEGER AS day_of_week,
       count(*) AS trip_count,
       sum(fare_paid)::DOUBLE / count(*) AS avg_fare,
       sum(fare_paid)::DECIMAL(18,2) AS total_revenue,
       dayname(min(trip_date)) AS day_name
FROM t
GROUP BY 1, 2
ORDER BY trip_count DESC, hour_of_day, day_of_week
