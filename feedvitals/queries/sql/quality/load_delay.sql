WITH delays AS (
    SELECT feed_type, fetch_ts_utc::DATE AS fetch_date,
        epoch(date_trunc('second', load_ts_utc) - fetch_ts_utc)::BIGINT AS delay
    FROM (${polled_records})
)
SELECT feed_type, fetch_date,
    count(*) AS record_count,
    quantile_cont(delay, 0.5) AS median_delay_s,
    quantile_cont(delay, 0.95) AS p95_delay_s,
    max(delay) AS max_delay_s,
    count(*) FILTER (delay > 300) AS over_5m,
    count(*) FILTER (delay > 86400) AS over_24h,
    count(*) FILTER (delay > 172800) AS over_48h
FROM delays
GROUP BY ALL
