WITH keys AS (
    SELECT 'records' AS table_name, fetch_ts_utc AS ts_utc, feed_type, entity_id
    FROM (${clocked_records}) WHERE entity_id IS NOT NULL
    UNION ALL SELECT 'feed_minute_facts', minute_utc, feed_type, NULL FROM (${record_facts})
    UNION ALL SELECT 'feed_health_5m', bucket_start_utc, feed_type, NULL FROM (${health_5m_sparse})
)
SELECT *, count(*) AS n FROM keys WHERE ts_utc IS NOT NULL AND feed_type IS NOT NULL GROUP BY ALL HAVING n > 1
