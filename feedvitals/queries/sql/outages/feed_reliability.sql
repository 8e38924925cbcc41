WITH feeds AS (
    SELECT feed_type, count(*) AS bucket_count, count(*) FILTER (health_status <> 'FAIL') AS up
    FROM (${health_5m_dense}) GROUP BY ALL
),
episodes AS (
    SELECT feed_type, count(*) AS n, max(300 * bucket_count) AS longest,
        avg(300 * bucket_count) FILTER (NOT ongoing) AS mean
    FROM (${outage_episodes}) GROUP BY ALL
)
SELECT feed_type, bucket_count, up / bucket_count AS availability, coalesce(n, 0) AS outages,
    coalesce(longest, 0) AS longest_outage_s, mean AS mean_recovery_s, 300 * up / n AS mean_uptime_s
FROM feeds LEFT JOIN episodes USING (feed_type)
