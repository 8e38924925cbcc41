WITH health AS (${health_5m_sparse}),
newest AS (
    SELECT 'table' AS scope, NULL::VARCHAR AS feed_type, max(bucket_end_utc) AS newest_bucket_end_utc FROM health
    UNION ALL
    SELECT 'feed', feed_type, max(bucket_end_utc) FROM feed_registry LEFT JOIN health USING (feed_type) GROUP BY ALL
)
SELECT *, coalesce(newest_bucket_end_utc >= TIMESTAMP '2026-03-09 17:45:00', false) AS passed FROM newest
