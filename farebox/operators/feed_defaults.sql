-- Valid feed lines typed, with omitted values set to the column defaults.
WITH v AS @feed_violations@,
ok AS (
  SELECT * FROM trip_feed f
  WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.batch_id = f.batch_id AND v.line_no = f.line_no)
),
money AS (
  SELECT *,
    round(TRY_CAST(regexp_extract(trim(fare_paid), '^([+-]?)([0-9]+)', 1) || regexp_extract(trim(fare_paid), '^([+-]?)([0-9]+)', 2)
          || '.' || rpad(substr(regexp_extract(trim(fare_paid), '\.([0-9]+)$', 1), 1, 3), 3, '0') AS DECIMAL(38,3)), 2) AS fare3,
    round(TRY_CAST(regexp_extract(trim(distance_traveled), '^([+-]?)([0-9]+)', 1)
          || regexp_extract(trim(distance_traveled), '^([+-]?)([0-9]+)', 2)
          || '.' || rpad(substr(regexp_extract(trim(distance_traveled), '\.([0-9]+)$', 1), 1, 3), 3, '0') AS DECIMAL(38,3)), 2)
      AS dist3
  FROM ok
)
SELECT batch_id, line_no,
       TRY_CAST(nullif(trim(trip_id), '') AS BIGINT) AS trip_id,
       TRY_CAST(nullif(trim(user_id), '') AS BIGINT) AS user_id,
       TRY_CAST(nullif(trim(route_id), '') AS BIGINT) AS route_id,
       TRY_CAST(nullif(trim(start_station_id), '') AS BIGINT) AS start_station_id,
       TRY_CAST(nullif(trim(end_station_id), '') AS BIGINT) AS end_station_id,
       coalesce(TRY_CAST(nullif(trim(trip_date), '') AS DATE), received_at::DATE) AS trip_date,
       coalesce(TRY_CAST(nullif(trim(start_time), '') AS TIMESTAMP), received_at) AS start_time,
       TRY_CAST(nullif(trim(end_time), '') AS TIMESTAMP) AS end_time,
       CASE WHEN nullif(trim(fare_paid), '') IS NOT NULL THEN fare3::DECIMAL(6,2) END AS fare_paid,
       coalesce(nullif(trim(payment_method), ''), 'card') AS payment_method,
       coalesce(nullif(trim(trip_status), ''), 'completed') AS trip_status,
       CASE WHEN nullif(trim(distance_traveled), '') IS NOT NULL THEN dist3::DECIMAL(6,2) END AS distance_traveled,
       received_at AS created_at
FROM money
