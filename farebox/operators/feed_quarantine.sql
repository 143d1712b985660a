-- Bad feed lines as received with their sorted 'rule:column' list.
WITH v AS @feed_violations@,
r AS (SELECT batch_id, line_no, list_sort(list(DISTINCT rule || ':' || column_name)) AS rules FROM v GROUP BY 1, 2)
SELECT f.batch_id, f.line_no, f.source_file, r.rules, f.trip_id, f.user_id, f.route_id, f.start_station_id,
       f.end_station_id, f.trip_date, f.start_time, f.end_time, f.fare_paid, f.payment_method, f.trip_status,
       f.distance_traveled
FROM trip_feed f JOIN r ON f.batch_id = r.batch_id AND f.line_no = r.line_no
