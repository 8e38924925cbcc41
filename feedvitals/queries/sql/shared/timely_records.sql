FROM (${polled_records}) WHERE load_ts_utc <= fetch_ts_utc + INTERVAL 48 HOUR
