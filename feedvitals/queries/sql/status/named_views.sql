WITH entities AS (
    -- The null feed matches no view but the first, as if it had no headers.
    SELECT feed_type, fetch_ts_utc,
        if(feed_type IS NULL, NULL, source_header_ts_utc) AS source_header_ts_utc,
        TIMESTAMP '2026-03-09 18:00:00' AS evaluated_ts_utc
    FROM (${canonical_entities})
)
SELECT feeds.* EXCLUDE (evaluated_ts_utc), health_status
FROM (${snapshot_of_entities}) AS feeds
LEFT JOIN (${status_of_entities}) AS grades USING (feed_type)
