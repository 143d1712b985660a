-- Ordered pairs of different stops of each known-mode route with tariff inputs.
WITH rm AS (
  SELECT r.route_id, m.base_fare, m.fare_per_mile, r.distance_miles
  FROM transit_routes r JOIN travel_modes m ON r.mode_id = m.mode_id
),
span AS (SELECT route_id, max(stop_order) - min(stop_order) AS span FROM route_stops GROUP BY 1)
SELECT a.route_id, a.station_id AS start_station_id, b.station_id AS end_station_id,
       abs(b.stop_order - a.stop_order)::INTEGER AS stops_apart,
       abs(b.stop_order - a.stop_order)::DOUBLE / nullif(span.span, 0)::DOUBLE AS fraction,
       rm.base_fare, rm.fare_per_mile, rm.distance_miles
FROM route_stops a
JOIN route_stops b ON a.route_id = b.route_id AND a.station_id <> b.station_id
JOIN rm ON a.route_id = rm.route_id
JOIN span ON a.route_id = span.route_id
