FROM (${clocked_records}) WHERE feed_type IS NOT NULL AND fetch_ts_utc IS NOT NULL
