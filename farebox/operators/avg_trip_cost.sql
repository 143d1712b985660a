-- Average cost per trip of each rider-month, rounded half up to cents.
WITH s AS @monthly_summary_build@
SELECT user_id, year, month, avg_trip_cost FROM s
