-- Each known mode's share of the month's known-mode trips.
WITH t AS (SELECT DISTINCT * FROM trips),
c AS (
  SELECT date_trunc('month', t.trip_date)::DATE AS month, m.mode_id, m.mode_name, count(*) AS trips
  FROM t JOIN transit_routes r ON t.route_id = r.route_id JOIN travel_modes m ON r.mode_id = m.mode_id
  GROUP BY 1, 2, 3
)
SELECT month, mode_name, trips, sum(trips) OVER (PARTITION BY month)::BIGINT AS month_trips,
       trips::DOUBLE / sum(trips) OVER (PARTITION BY month)::DOUBLE AS share
FROM c
