-- Rider-month summaries of registered riders with their username.
WITH s AS @monthly_summary_build@
SELECT s.user_id, u.username, s.year, s.month, s.total_trips, s.total_spent, s.total_distance,
       s.avg_trip_cost, s.most_used_mode
FROM s JOIN riders u ON s.user_id = u.user_id
ORDER BY s.year DESC, s.month DESC, s.total_spent DESC, s.user_id
