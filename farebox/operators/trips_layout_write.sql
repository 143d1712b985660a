-- Trip rows per trip month, copies included.
SELECT date_trunc('month', trip_date)::DATE AS trip_month, count(*) AS rows FROM trips GROUP BY 1
