WITH windowed AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, fetch_ts_utc) - to_minutes(unnest([0, 5, 10])) AS window_start_utc, feed_type,
        epoch(fetch_ts_utc - source_header_ts_utc)::BIGINT AS lag_s
    FROM (${timely_records})
    WHERE source_header_ts_utc IS NOT NULL
)
SELECT window_start_utc, window_start_utc + INTERVAL 15 MINUTE AS window_end_utc, feed_type,
    count(*) AS record_count, avg(lag_s) AS avg_lag_s, max(lag_s) AS max_lag_s
FROM windowed
GROUP BY ALL
