-- Reads `facts`.
WITH states AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, minute_utc) AS bucket_start_utc,
        bucket_start_utc + INTERVAL 5 MINUTE AS bucket_end_utc,
        feed_type,
        max(COLUMNS('^latest_'))
    FROM facts
    GROUP BY ALL
)
FROM (${measurements_of_states})
