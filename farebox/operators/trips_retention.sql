-- Trip rows dated on or after 2024-11-15 minus 12 months, copies included.
SELECT * FROM trips WHERE trip_date >= (DATE '2024-11-15' - INTERVAL 12 MONTH)::DATE
