WITH buckets AS (
    SELECT *, bucket_start_utc < TIMESTAMP '2026-03-09 00:00:00' AS training
    FROM (${bucket_metrics}) WHERE feed_type IS NOT NULL
),
limits AS (
    SELECT feed_type,
        greatest(list_sort(list(seconds_since_last_fetch))[(99 * count(*) + 99) // 100], 0)
            AS max_ingestion_staleness_s,
        greatest(list_sort(list(seconds_source_stale))[(99 * count(*) + 99) // 100], 0)
            AS max_source_staleness_s,
        greatest(list_sort(list(seconds_ingestion_lag))[(99 * count(*) + 99) // 100], 0)
            AS max_ingestion_lag_s,
        count(*) AS train_buckets
    FROM buckets WHERE training GROUP BY feed_type HAVING train_buckets >= 12
),
measured AS (FROM limits LEFT JOIN (FROM buckets WHERE NOT training) USING (feed_type))
SELECT feed_type, COLUMNS('^max_'), train_buckets,
    count(bucket_start_utc) AS test_buckets, count(primary_issue) AS test_breaches
FROM (${grades_of_measured})
GROUP BY ALL
