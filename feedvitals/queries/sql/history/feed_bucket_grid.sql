SELECT bucket_start_utc, bucket_start_utc + INTERVAL 5 MINUTE AS bucket_end_utc, feed_type
FROM (
    SELECT feed_type,
        unnest(range(TIMESTAMP '2026-03-07 18:00:00', TIMESTAMP '2026-03-09 18:00:00', INTERVAL 5 MINUTE))
            AS bucket_start_utc
    FROM feed_registry
)
