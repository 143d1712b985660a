-- Trips, revenue and riders per month and normalized payment method.
WITH t AS (SELECT DISTINCT * FROM trips)
SELECT date_trunc('month', trip_date)::DATE AS month,
       coalesce(nullif(lower(trim(payment_method)), ''), 'unknown') AS payment_method,
       count(*) AS trips, sum(fare_paid)::DECIMAL(18,2) AS revenue, count(DISTINCT user_id) AS riders
FROM t GROUP BY 1, 2
