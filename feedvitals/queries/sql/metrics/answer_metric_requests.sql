WITH accepted AS (
    SELECT request_id,
        any_value(stands_for) FILTER (role = 'metric') AS wanted,
        coalesce(list(stands_for) FILTER (role = 'dimension'), []) AS groups
    FROM (${request_terms})
    GROUP BY request_id
    HAVING bool_and(usable)
),
health AS (SELECT *, hour(bucket_start_utc) * 60 + minute(bucket_start_utc) AS day_minute FROM (${health_5m_dense})),
answers AS (
    SELECT request_id, wanted,
        if('feed_type' IN groups, health.feed_type, NULL) AS by_feed,
        if('health_status' IN groups, health_status, NULL) AS by_status,
        if('primary_issue' IN groups, primary_issue, NULL) AS by_issue,
        if('bucket_start_utc' IN groups, bucket_start_utc, NULL) AS by_start,
        if('bucket_end_utc' IN groups, bucket_end_utc, NULL) AS by_end,
        ${six_metrics}
    FROM accepted
    JOIN metric_requests AS asked USING (request_id)
    JOIN health ON asked.feed_type IS NULL OR asked.feed_type = health.feed_type
    WHERE (last_hours IS NULL OR epoch(TIMESTAMP '2026-03-09 18:00:00' - bucket_start_utc) / 3600 <= last_hours)
        AND (calendar_day IS NULL OR bucket_start_utc::DATE = calendar_day)
        AND CASE WHEN exclude_from <= exclude_to THEN day_minute < exclude_from OR day_minute >= exclude_to
            WHEN exclude_from > exclude_to THEN day_minute < exclude_from AND day_minute >= exclude_to
            ELSE true END
    GROUP BY ALL
),
completed AS (
    FROM answers
    UNION ALL BY NAME
    SELECT request_id, wanted, 0 AS bucket_count
    FROM accepted ANTI JOIN answers USING (request_id) WHERE len(groups) = 0
)
SELECT request_id, wanted AS metric, by_feed AS feed_type, by_status AS health_status, by_issue AS primary_issue,
    by_start AS bucket_start_utc, by_end AS bucket_end_utc,
    CASE wanted
        WHEN 'bucket_count' THEN bucket_count
        WHEN 'avg_pipeline_freshness_s' THEN avg_pipeline_freshness_s
        WHEN 'avg_ingestion_lag_s' THEN avg_ingestion_lag_s
        WHEN 'p95_ingestion_lag_s' THEN p95_ingestion_lag_s
        WHEN 'fail_buckets' THEN fail_buckets
        WHEN 'warn_buckets' THEN warn_buckets
    END::DOUBLE AS value
FROM completed
