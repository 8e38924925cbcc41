WITH scenarios AS (SELECT *, unnest([50, 100, 200, 400]) AS limit_percent FROM feed_thresholds),
measured AS (
    SELECT limit_percent, feed_type, health_status AS old_status,
        COLUMNS('^seconds_') * 100,
        COLUMNS('^max_')::HUGEINT * limit_percent
    FROM (${health_5m_dense}) JOIN scenarios USING (feed_type)
)
SELECT limit_percent, feed_type,
    count(*) FILTER (health_status = 'OK') AS ok_buckets,
    count(*) FILTER (health_status = 'WARN') AS warn_buckets,
    count(*) FILTER (health_status = 'FAIL') AS fail_buckets,
    count(*) FILTER (health_status <> old_status) AS changed_buckets
FROM (${grades_of_measured})
GROUP BY ALL
