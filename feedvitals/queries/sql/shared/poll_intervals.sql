SELECT *,
    lag(fetch_ts_utc) OVER timeline AS previous_fetch,
    lag(source_header_ts_utc) OVER timeline AS previous_header,
    epoch(fetch_ts_utc - previous_fetch)::BIGINT AS interval_s
FROM (${poll_summary})
WINDOW timeline AS (PARTITION BY feed_type ORDER BY fetch_ts_utc)
