SELECT feed_type, latest_fetch_ts_utc, seconds_since_last_fetch FROM (${feed_snapshot})
