-- Reads `facts` and the one-row `grid`: where its 48 hours end, and its bucket width in minutes.
WITH starts AS (
    SELECT unnest(range(grid_end - INTERVAL 48 HOUR, grid_end, to_minutes(width))) AS bucket_start_utc, width FROM grid
)
SELECT bucket_start_utc, bucket_start_utc + to_minutes(width) AS bucket_end_utc, feed_type,
    max(COLUMNS('^latest_')),
    bool_and(minute_utc < bucket_start_utc) AS carried
FROM starts JOIN facts ON minute_utc < bucket_start_utc + to_minutes(width)
GROUP BY ALL
