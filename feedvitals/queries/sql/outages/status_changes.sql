WITH changes AS (
    SELECT feed_type, bucket_end_utc AS changed_at_utc, health_status, primary_issue,
        lag(health_status) OVER timeline AS previous_status,
        lag(primary_issue) OVER timeline AS previous_issue
    FROM (${health_5m_dense})
    WINDOW timeline AS (PARTITION BY feed_type ORDER BY bucket_start_utc)
    QUALIFY health_status IS DISTINCT FROM previous_status OR primary_issue IS DISTINCT FROM previous_issue
)
SELECT *,
    epoch(changed_at_utc - lag(changed_at_utc) OVER (PARTITION BY feed_type ORDER BY changed_at_utc))::BIGINT
        AS previous_duration_s
FROM changes
