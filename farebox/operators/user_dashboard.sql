-- Current-month figures (month of 2024-11-15), favourite route and lifetime figures per rider.
WITH t AS (SELECT DISTINCT * FROM trips),
cur AS (
  SELECT user_id, count(*) AS n, sum(fare_paid) AS s FROM t
  WHERE year(trip_date) = 2024 AND month(trip_date) = 11 GROUP BY user_id
),
fav AS @favorite_route@,
life AS @lifetime_stats@
SELECT cur.user_id,
       cur.n AS current_month_trips,
       cur.s::DECIMAL(18,2) AS current_month_spending,
       fav.favorite_route,
       life.total_trips AS total_lifetime_trips,
       life.total_spending AS total_lifetime_spending
FROM cur JOIN fav ON cur.user_id = fav.user_id JOIN life ON cur.user_id = life.user_id
