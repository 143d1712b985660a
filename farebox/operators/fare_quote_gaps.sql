-- Fares paid against the quoted fare of the same route journey, per route.
WITH q AS @fare_quote@,
t AS (SELECT DISTINCT * FROM trips),
j AS (
  SELECT t.route_id, t.fare_paid, q.fare_quote FROM t
  JOIN q ON t.route_id = q.route_id AND t.start_station_id = q.start_station_id AND t.end_station_id = q.end_station_id
)
SELECT route_id, count(*) AS quoted_trips, sum(fare_paid)::DECIMAL(18,2) AS fare_sum,
       sum(fare_quote)::DECIMAL(18,2) AS quote_sum,
       count(*) FILTER (WHERE fare_paid < fare_quote) AS underpaid_trips,
       count(*) FILTER (WHERE fare_paid > fare_quote) AS overpaid_trips,
       (sum(fare_quote) - sum(fare_paid))::DOUBLE / count(*)::DOUBLE AS avg_shortfall
FROM j GROUP BY route_id
