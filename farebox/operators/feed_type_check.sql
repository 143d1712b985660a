-- Present (trimmed) feed values that do not parse as their type, or text over 20 characters.
WITH f AS (
  SELECT batch_id::VARCHAR || ':' || line_no::VARCHAR AS row_key,
         nullif(trim(trip_id), '') AS trip_id, nullif(trim(user_id), '') AS user_id,
         nullif(trim(route_id), '') AS route_id, nullif(trim(start_station_id), '') AS start_station_id,
         nullif(trim(end_station_id), '') AS end_station_id, nullif(trim(trip_date), '') AS trip_date,
         nullif(trim(start_time), '') AS start_time, nullif(trim(end_time), '') AS end_time,
         nullif(trim(fare_paid), '') AS fare_paid, nullif(trim(distance_traveled), '') AS distance_traveled,
         nullif(trim(payment_method), '') AS payment_method, nullif(trim(trip_status), '') AS trip_status
  FROM trip_feed
),
v AS (
  SELECT row_key, 'trip_id' AS c, trip_id AS x, 'id' AS kind FROM f
  UNION ALL SELECT row_key, 'user_id', user_id, 'id' FROM f
  UNION ALL SELECT row_key, 'route_id', route_id, 'id' FROM f
  UNION ALL SELECT row_key, 'start_station_id', start_station_id, 'id' FROM f
  UNION ALL SELECT row_key, 'end_station_id', end_station_id, 'id' FROM f
  UNION ALL SELECT row_key, 'fare_paid', fare_paid, 'money' FROM f
  UNION ALL SELECT row_key, 'distance_traveled', distance_traveled, 'money' FROM f
  UNION ALL SELECT row_key, 'trip_date', trip_date, 'date' FROM f
  UNION ALL SELECT row_key, 'start_time', start_time, 'ts' FROM f
  UNION ALL SELECT row_key, 'end_time', end_time, 'ts' FROM f
  UNION ALL SELECT row_key, 'payment_method', payment_method, 'text' FROM f
  UNION ALL SELECT row_key, 'trip_status', trip_status, 'text' FROM f
),
m AS (
  SELECT *,
         CASE WHEN kind = 'money' AND regexp_full_match(x, '([+-]?)([0-9]+)(\.([0-9]+))?') THEN
           round(TRY_CAST(regexp_extract(x, '^([+-]?)([0-9]+)', 1) || regexp_extract(x, '^([+-]?)([0-9]+)', 2) || '.'
                 || rpad(substr(regexp_extract(x, '\.([0-9]+)$', 1), 1, 3), 3, '0') AS DECIMAL(38,3)), 2)
         END AS money
  FROM v WHERE x IS NOT NULL
)
SELECT DISTINCT 'trip_feed' AS table_name,
       CASE WHEN kind = 'text' THEN 'length' ELSE 'type' END AS rule, c AS column_name, row_key
FROM m
WHERE (kind = 'id' AND NOT (regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL))
   OR (kind = 'money' AND NOT coalesce(abs(money) < 10000, false))
   OR (kind = 'date' AND NOT (regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(x AS DATE) IS NOT NULL))
   OR (kind = 'ts' AND NOT (regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                            AND TRY_CAST(x AS TIMESTAMP) IS NOT NULL))
   OR (kind = 'text' AND length(x) > 20)
