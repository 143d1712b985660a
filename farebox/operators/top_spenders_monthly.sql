-- The ten highest-spending rider-months of each month.
WITH s AS @monthly_summary_build@
SELECT year, month, rank, user_id, total_spent, total_trips FROM (
  SELECT year, month, user_id, total_spent, total_trips,
         row_number() OVER (PARTITION BY year, month ORDER BY total_spent DESC, user_id)::INTEGER AS rank
  FROM s
) WHERE rank <= 10
