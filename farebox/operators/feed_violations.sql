-- Every rule each feed line breaks, one row per line, rule and column.
WITH c AS (
  SELECT * FROM @feed_type_check@
  UNION ALL SELECT * FROM @not_null_check@
  UNION ALL SELECT * FROM @domain_check@
  UNION ALL SELECT * FROM @unique_check@
  UNION ALL SELECT * FROM @foreign_key_check@
)
SELECT DISTINCT split_part(row_key, ':', 1)::BIGINT AS batch_id, split_part(row_key, ':', 2)::INTEGER AS line_no,
       rule, column_name
FROM c WHERE table_name = 'trip_feed'
