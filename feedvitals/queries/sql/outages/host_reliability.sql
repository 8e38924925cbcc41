WITH hosted AS (
    SELECT *, lower(regexp_extract(url, '://([^/]*)', 1)) AS host
    FROM (${health_5m_dense}) JOIN feed_registry USING (feed_type)
)
SELECT host, count(DISTINCT feed_type) AS feeds, count(DISTINCT bucket_start_utc) AS bucket_count,
    bucket_count - count(DISTINCT bucket_start_utc) FILTER (health_status <> 'FAIL') AS down_buckets,
    avg((health_status <> 'FAIL')::INT) AS feed_availability
FROM hosted
WHERE host <> ''
GROUP BY host
