-- Rider-month summaries from the month of 2024-11-15 minus 12 months onwards.
WITH s AS @monthly_summary_build@
SELECT * FROM s
WHERE year * 12 + month >= year((DATE '2024-11-15' - INTERVAL 12 MONTH)::DATE) * 12
                           + month((DATE '2024-11-15' - INTERVAL 12 MONTH)::DATE)
