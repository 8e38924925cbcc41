WITH facts AS (${record_facts}),
grid AS (SELECT TIMESTAMP '2026-03-09 18:00:00' AS grid_end, unnest([1, 5, 15, 60]) AS width),
limits AS (${registered_limits})
SELECT (epoch(bucket_end_utc - bucket_start_utc) / 60)::INT AS bucket_minutes, feed_type,
    count(*) AS bucket_count,
    count(*) FILTER (health_status = 'FAIL') AS fail_buckets,
    count(*) FILTER (health_status = 'WARN') AS warn_buckets,
    max(seconds_since_last_fetch) AS max_fetch_age_s
FROM (${dense_of_facts})
GROUP BY ALL
