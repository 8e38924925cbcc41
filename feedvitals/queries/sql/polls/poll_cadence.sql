SELECT feed_type, count(*) AS polls, count(DISTINCT source_header_ts_utc) AS distinct_headers,
    quantile_cont(interval_s, 0.5) AS median_interval_s,
    quantile_cont(interval_s, 0.95) AS p95_interval_s,
    max(interval_s) AS max_interval_s
FROM (${poll_intervals})
GROUP BY feed_type
