WITH ${rebuilt_health_tables},
health AS (FROM health_1, run_1 UNION ALL FROM health_2, run_2 UNION ALL FROM health_3, run_3),
minutes AS (FROM facts_1, run_1 UNION ALL FROM facts_2, run_2 UNION ALL FROM facts_3, run_3),
spans (last_hours) AS (VALUES (24), (72))
SELECT run_time AS run_ts_utc, last_hours, feed_type, min(bucket_start_utc) AS first_bucket_utc,
    (
        SELECT count(*) FROM minutes
        WHERE minutes.run_time = health.run_time AND minutes.feed_type = health.feed_type
            AND minute_utc >= minutes.run_time - to_hours(last_hours) AND minute_utc < minutes.run_time
    ) AS minute_count,
    ${six_metrics}
FROM health JOIN spans ON bucket_start_utc >= run_time - to_hours(last_hours) AND bucket_start_utc < run_time
GROUP BY run_time, last_hours, feed_type
