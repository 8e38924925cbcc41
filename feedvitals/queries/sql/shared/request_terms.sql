WITH words AS (
    SELECT request_id, 'metric' AS role, metric AS word FROM metric_requests
    UNION ALL SELECT request_id, 'dimension', unnest(dimensions) FROM metric_requests
)
SELECT request_id, role, word, stands_for,
    coalesce(if(
        role = 'metric',
        stands_for IN ('bucket_count', 'avg_pipeline_freshness_s', 'avg_ingestion_lag_s', 'p95_ingestion_lag_s',
            'fail_buckets', 'warn_buckets'),
        stands_for IN ('feed_type', 'health_status', 'primary_issue', 'bucket_start_utc', 'bucket_end_utc')
    ), false) AS usable
FROM words LEFT JOIN metric_terms ON term = lower(trim(word, ' '))
