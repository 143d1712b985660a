-- Rider-month totals the stream keeps current, once it has caught up.
SELECT user_id, year, month, total_trips, total_spent, total_distance, avg_trip_cost FROM @monthly_summary_build@
