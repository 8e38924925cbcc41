-- Reads `facts`.
WITH measured AS (
    SELECT buckets.*, limits.* EXCLUDE (feed_type)
    FROM (${buckets_of_facts}) AS buckets
    LEFT JOIN feed_thresholds AS limits ON lower(trim(buckets.feed_type, ' ')) = lower(trim(limits.feed_type, ' '))
),
graded AS (
    SELECT *, list_count([max_ingestion_staleness_s, max_source_staleness_s, max_ingestion_lag_s]) < 3 AS incomplete
    FROM (${grades_of_measured})
)
SELECT * EXCLUDE (incomplete) REPLACE (
    if(incomplete, 'FAIL', health_status) AS health_status,
    coalesce(primary_issue, if(incomplete, 'missing_thresholds', NULL)) AS primary_issue
)
FROM graded
