-- Late, early and maximum lateness (days from trip date to load date) per trip month.
WITH t AS (SELECT DISTINCT * FROM trips),
l AS (SELECT trip_date, datediff('day', trip_date, created_at::DATE) AS late FROM t)
SELECT date_trunc('month', trip_date)::DATE AS month, count(*) AS trips,
       count(*) FILTER (WHERE late > 1) AS late_trips,
       max(late)::INTEGER AS max_lateness_days,
       count(*) FILTER (WHERE late < 0) AS early_trips
FROM l GROUP BY 1
