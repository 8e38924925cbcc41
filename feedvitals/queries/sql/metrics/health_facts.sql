SELECT bucket_start_utc, bucket_end_utc, feed_type, health_status, primary_issue, COLUMNS('^seconds_')
FROM (${health_5m_dense})
WHERE bucket_start_utc >= TIMESTAMP '2026-03-09 12:00:00' AND health_status <> 'OK'
