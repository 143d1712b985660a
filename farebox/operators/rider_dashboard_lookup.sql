-- Dashboard figures of rider 1 for the month of 2024-11-15.
WITH d AS @user_dashboard@
SELECT current_month_trips, current_month_spending, favorite_route, total_lifetime_trips, total_lifetime_spending
FROM d WHERE user_id = 1
