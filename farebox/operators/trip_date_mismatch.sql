-- Trips whose trip date differs from the date of their start time.
WITH t AS (SELECT DISTINCT * FROM trips)
SELECT trip_id, trip_date, start_time, datediff('day', start_time::DATE, trip_date)::INTEGER AS day_difference
FROM t WHERE trip_date <> start_time::DATE
