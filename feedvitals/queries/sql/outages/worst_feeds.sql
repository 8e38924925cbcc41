WITH days AS (
    SELECT bucket_start_utc::DATE AS bucket_date, feed_type, ${six_metrics} FROM (${health_5m_dense}) GROUP BY ALL
)
SELECT bucket_date,
    row_number() OVER (PARTITION BY bucket_date ORDER BY fail_buckets DESC, warn_buckets DESC, feed_type)::INT AS place,
    feed_type, bucket_count, fail_buckets, warn_buckets
FROM days
WHERE fail_buckets > 0 OR warn_buckets > 0
QUALIFY place <= 10
