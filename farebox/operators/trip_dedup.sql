-- One row per trip id with every column as stored.
SELECT DISTINCT * FROM trips
