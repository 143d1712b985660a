-- Stations of each route in stop order with first and last stop and a numbering-gap flag.
SELECT route_id,
       list(station_id ORDER BY stop_order, station_id) AS station_ids,
       count(*)::INTEGER AS stops,
       arg_min(station_id, stop_order) AS first_station_id,
       arg_max(station_id, stop_order) AS last_station_id,
       NOT (min(stop_order) = 1 AND max(stop_order) = count(*) AND count(DISTINCT stop_order) = count(*)) AS has_gap
FROM route_stops GROUP BY route_id
