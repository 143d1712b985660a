-- Fare of each route journey: least(15.00, base + stops_apart / span * rate * miles), rounded half up.
WITH j AS (
  SELECT a.route_id, a.station_id AS start_station_id, b.station_id AS end_station_id,
         abs(b.stop_order - a.stop_order) AS apart, span.span, m.base_fare, m.fare_per_mile, r.distance_miles
  FROM route_stops a
  JOIN route_stops b ON a.route_id = b.route_id AND a.station_id <> b.station_id
  JOIN transit_routes r ON a.route_id = r.route_id
  JOIN travel_modes m ON r.mode_id = m.mode_id
  JOIN (SELECT route_id, max(stop_order) - min(stop_order) AS span FROM route_stops GROUP BY 1) span
    ON a.route_id = span.route_id
),
c AS (
  SELECT *, (apart * fare_per_mile * distance_miles * 10000)::BIGINT AS scaled FROM j
)
SELECT route_id, start_station_id, end_station_id,
       least(15.00, base_fare + (CASE WHEN scaled = 0 THEN 0
                                      WHEN span <> 0 THEN (2 * scaled + 100 * span) // (200 * span) END)::DECIMAL(18,0)
                                 / 100)::DECIMAL(6,2) AS fare_quote
FROM c
