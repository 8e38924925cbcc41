SELECT feed_type, ${six_metrics}
FROM (${health_5m_dense})
WHERE bucket_start_utc >= TIMESTAMP '2026-03-08 18:00:00'
GROUP BY ALL
