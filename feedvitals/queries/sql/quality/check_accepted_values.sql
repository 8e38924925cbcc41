WITH facts AS (${record_facts}),
health AS (${sparse_of_facts}),
cells AS (
    SELECT 'records' AS table_name, 'feed_type' AS column_name, feed_type AS value FROM audit_records
    UNION ALL SELECT 'feed_minute_facts', 'feed_type', feed_type FROM facts
    UNION ALL SELECT 'feed_health_5m', 'feed_type', feed_type FROM health
    UNION ALL SELECT 'feed_health_5m', 'health_status', health_status FROM health
    UNION ALL SELECT 'feed_health_5m', 'primary_issue', primary_issue FROM health
),
accepted AS (
    SELECT 'feed_type' AS column_name, feed_type AS value FROM feed_registry
    UNION ALL SELECT 'health_status', unnest(['OK', 'WARN', 'FAIL'])
    UNION ALL SELECT 'primary_issue', unnest(['pipeline_stale', 'source_stale', 'ingestion_lag_high'])
)
SELECT table_name, column_name, value, count(*) AS n
FROM cells ANTI JOIN accepted USING (column_name, value)
WHERE value IS NOT NULL
GROUP BY ALL
