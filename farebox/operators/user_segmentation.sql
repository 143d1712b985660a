-- Lifetime activity and usage segment of every registered rider.
WITH t AS (SELECT DISTINCT * FROM trips),
a AS (
  SELECT t.user_id,
         count(*) AS n,
         sum(t.fare_paid) AS s,
         count(DISTINCT r.mode_id) AS modes_used,
         count(DISTINCT date_trunc('month', t.trip_date)) AS active_months
  FROM t LEFT JOIN transit_routes r ON t.route_id = r.route_id
  GROUP BY t.user_id
)
SELECT u.user_id,
       u.username,
       u.preferred_payment_method,
       coalesce(a.n, 0)::BIGINT AS total_trips,
       a.s::DECIMAL(18,2) AS total_spent,
       a.s::DOUBLE / a.n AS avg_trip_cost,
       coalesce(a.modes_used, 0)::BIGINT AS modes_used,
       coalesce(a.active_months, 0)::BIGINT AS active_months,
       CASE WHEN coalesce(a.n, 0) > 100 THEN 'Heavy User'
            WHEN coalesce(a.n, 0) > 50 THEN 'Regular User'
            WHEN coalesce(a.n, 0) > 10 THEN 'Occasional User'
            ELSE 'Light User' END AS user_segment
FROM riders u LEFT JOIN a ON u.user_id = a.user_id
ORDER BY total_trips DESC, u.user_id
