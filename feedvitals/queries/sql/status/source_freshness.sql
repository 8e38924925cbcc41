SELECT feed_type, latest_source_ts_utc, seconds_source_stale
FROM (${feed_snapshot})
WHERE latest_source_ts_utc IS NOT NULL
