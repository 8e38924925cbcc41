WITH entities AS (${canonical_entities})
SELECT 'feed_type' AS column_name, filename, file_row_number, load_ts, raw FROM entities WHERE feed_type IS NULL
UNION ALL
SELECT 'fetch_ts_utc', filename, file_row_number, load_ts, raw FROM entities WHERE fetch_ts_utc IS NULL
