-- Each rider's most ridden known route; ties go to the lowest route id.
WITH t AS (SELECT DISTINCT * FROM trips),
rc AS (
  SELECT t.user_id, t.route_id, r.route_name, count(*) AS c
  FROM t JOIN transit_routes r ON t.route_id = r.route_id GROUP BY 1, 2, 3
)
SELECT user_id, route_id AS favorite_route_id, route_name AS favorite_route, c AS trip_count FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY c DESC, route_id) AS rn FROM rc
) WHERE rn = 1
