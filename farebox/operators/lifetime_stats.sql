-- Distinct trips and their fare sum per user id over all stored trips.
WITH t AS (SELECT DISTINCT * FROM trips)
SELECT user_id, count(*) AS total_trips, sum(fare_paid)::DECIMAL(18,2) AS total_spending
FROM t GROUP BY user_id
