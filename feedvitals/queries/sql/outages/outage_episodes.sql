WITH failing AS (
    SELECT *,
        bucket_start_utc - to_minutes(5 * row_number() OVER (PARTITION BY feed_type ORDER BY bucket_start_utc))
            AS island
    FROM (${health_5m_dense})
    WHERE health_status = 'FAIL'
)
SELECT feed_type, min(bucket_start_utc) AS start_utc, max(bucket_end_utc) AS end_utc, count(*) AS bucket_count,
    arg_min(primary_issue, bucket_start_utc) AS first_issue,
    end_utc = TIMESTAMP '2026-03-09 18:00:00' AS ongoing
FROM failing
GROUP BY feed_type, island
