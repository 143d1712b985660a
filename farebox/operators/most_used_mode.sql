-- Most frequent known mode per rider-month; ties go to the first name.
WITH t AS (SELECT DISTINCT * FROM trips),
mc AS (
  SELECT t.user_id, year(t.trip_date)::INTEGER AS year, month(t.trip_date)::INTEGER AS month,
         m.mode_name, count(*) AS c
  FROM t JOIN transit_routes r ON t.route_id = r.route_id JOIN travel_modes m ON r.mode_id = m.mode_id
  GROUP BY 1, 2, 3, 4
)
SELECT user_id, year, month, mode_name AS most_used_mode, c AS mode_trips FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, year, month ORDER BY c DESC, mode_name) AS rn FROM mc
) WHERE rn = 1
