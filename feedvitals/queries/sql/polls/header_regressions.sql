SELECT feed_type, fetch_ts_utc, source_header_ts_utc,
    max(source_header_ts_utc) OVER (PARTITION BY feed_type ORDER BY fetch_ts_utc) AS previous_max_ts_utc,
    epoch(previous_max_ts_utc - source_header_ts_utc)::BIGINT AS seconds_back
FROM (${poll_summary})
QUALIFY seconds_back > 0
