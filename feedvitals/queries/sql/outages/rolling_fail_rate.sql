SELECT bucket_start_utc, feed_type,
    count(*) OVER last_hour AS buckets_1h, avg((health_status = 'FAIL')::INT) OVER last_hour AS fail_rate_1h,
    count(*) OVER last_day AS buckets_24h, avg((health_status = 'FAIL')::INT) OVER last_day AS fail_rate_24h
FROM (${health_5m_dense})
WINDOW last_hour AS (PARTITION BY feed_type ORDER BY bucket_start_utc RANGE INTERVAL 55 MINUTE PRECEDING),
    last_day AS (PARTITION BY feed_type ORDER BY bucket_start_utc RANGE INTERVAL 1435 MINUTE PRECEDING)
