WITH sparse AS (
    SELECT bucket_start_utc, feed_type,
        arg_max(health_status, list_position(['OK', 'WARN', 'FAIL'], health_status)) AS worst
    FROM (${health_5m_sparse})
    WHERE feed_type IS NOT NULL
        AND bucket_start_utc >= TIMESTAMP '2026-03-07 18:00:00' AND bucket_start_utc < TIMESTAMP '2026-03-09 18:00:00'
    GROUP BY ALL
)
SELECT feed_type, coalesce(worst, 'absent') AS sparse_status, coalesce(health_status, 'absent') AS dense_status,
    count(*) AS bucket_count, min(bucket_start_utc) AS first_bucket_utc, max(bucket_start_utc) AS last_bucket_utc
FROM sparse FULL JOIN (${health_5m_dense}) USING (bucket_start_utc, feed_type)
GROUP BY ALL
