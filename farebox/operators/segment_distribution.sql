-- Riders, trips, spend and share per usage segment.
WITH s AS @user_segmentation@
SELECT user_segment, count(*) AS riders, sum(total_trips)::BIGINT AS total_trips,
       sum(total_spent)::DECIMAL(18,2) AS total_spent,
       count(*)::DOUBLE / (SELECT count(*) FROM riders) AS share
FROM s GROUP BY user_segment
