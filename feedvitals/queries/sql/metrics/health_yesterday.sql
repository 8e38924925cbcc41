SELECT feed_type, health_status, primary_issue, ${six_metrics}
FROM (${health_5m_dense})
WHERE bucket_start_utc::DATE = DATE '2026-03-08'
GROUP BY ALL
