-- Monthly retention of riders grouped by the month of their first trip.
WITH um AS (SELECT DISTINCT user_id, date_trunc('month', trip_date)::DATE AS month FROM trips),
c AS (SELECT user_id, min(month) AS cohort_month FROM um GROUP BY user_id),
j AS (
  SELECT c.cohort_month, (datediff('month', c.cohort_month, um.month))::INTEGER AS months_since, um.user_id
  FROM um JOIN c ON um.user_id = c.user_id
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT j.cohort_month, j.months_since, sizes.cohort_size, count(*) AS active_riders,
       count(*)::DOUBLE / sizes.cohort_size AS retention
FROM j JOIN sizes ON j.cohort_month = sizes.cohort_month
GROUP BY j.cohort_month, j.months_since, sizes.cohort_size
