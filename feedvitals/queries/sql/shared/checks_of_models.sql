-- Reads `entities`, `facts`, `health` and the one-value `moment`: the twenty checks.
WITH cells AS (
    FROM (SELECT 'stg_entities_canonical' AS table_name, feed_type, fetch_ts_utc::VARCHAR AS fetch_ts_utc FROM entities)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (feed_type, fetch_ts_utc))
    UNION ALL
    FROM (SELECT 'feed_minute_facts' AS table_name, COLUMNS(*)::VARCHAR FROM facts)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
    UNION ALL
    FROM (
        SELECT 'feed_health_5m' AS table_name, COLUMNS('^(bucket_|feed_type|seconds_|health_status)')::VARCHAR
        FROM health
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
),
declared AS (
    SELECT 'stg_entities_canonical' AS table_name, unnest(['feed_type', 'fetch_ts_utc']) AS column_name
    UNION ALL
    SELECT 'feed_minute_facts',
        unnest(['minute_utc', 'feed_type', 'latest_fetch_ts_utc', 'latest_source_ts_utc', 'seconds_ingestion_lag'])
    UNION ALL
    SELECT 'feed_health_5m', unnest([
        'bucket_start_utc', 'bucket_end_utc', 'feed_type',
        'seconds_since_last_fetch', 'seconds_source_stale', 'seconds_ingestion_lag', 'health_status'
    ])
),
checked AS (FROM declared LEFT JOIN (SELECT *, true AS found FROM cells) USING (table_name, column_name)),
counts AS (
    SELECT table_name, column_name, 'not_null' AS check_name, count(found) - count(value) AS failures
    FROM checked GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, 'accepted_values', count(value) - count(feed_type)
    FROM checked LEFT JOIN feed_registry ON value = feed_type WHERE column_name = 'feed_type' GROUP BY ALL
    UNION ALL
    SELECT 'feed_health_5m', 'health_status', 'accepted_values', count(*)
    FROM health WHERE health_status NOT IN ('OK', 'WARN', 'FAIL')
    UNION ALL
    SELECT 'feed_health_5m', 'primary_issue', 'accepted_values', count(*)
    FROM health WHERE primary_issue NOT IN ('pipeline_stale', 'source_stale', 'ingestion_lag_high')
    UNION ALL
    SELECT 'feed_health_5m', NULL, 'recent', (count(*) = 0)::BIGINT
    FROM health WHERE bucket_end_utc >= (FROM moment) - INTERVAL 15 MINUTE
)
SELECT table_name, column_name, check_name,
    (SELECT count(*) FROM cells WHERE cells.table_name = counts.table_name AND cells.column_name = 'feed_type')
        AS rows_checked,
    failures, failures = 0 AS passed
FROM counts
