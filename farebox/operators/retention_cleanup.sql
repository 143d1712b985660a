-- Distinct trips dated before 2024-11-15 minus 12 months.
SELECT count(DISTINCT trip_id) AS rows_deleted FROM trips
WHERE trip_date < (DATE '2024-11-15' - INTERVAL 12 MONTH)::DATE
