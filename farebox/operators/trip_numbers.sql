-- Dense trip numbers from 1000000 in trip id order.
SELECT trip_id, 999999 + dense_rank() OVER (ORDER BY trip_id) AS trip_number
FROM (SELECT DISTINCT trip_id FROM trips)
