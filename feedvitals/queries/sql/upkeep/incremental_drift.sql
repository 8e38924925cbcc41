WITH ${incremental_fact_tables},
run AS (FROM run_3)
SELECT minute_utc, feed_type,
    if(kept.latest_source_ts_utc IS NULL, 'missing', 'outdated') AS drift,
    kept.latest_fetch_ts_utc AS stored_fetch_ts_utc, kept.latest_source_ts_utc AS stored_source_ts_utc,
    whole.latest_fetch_ts_utc AS full_fetch_ts_utc, whole.latest_source_ts_utc AS full_source_ts_utc
FROM (${facts_seen_by_run}) AS whole LEFT JOIN facts_3 AS kept USING (minute_utc, feed_type)
WHERE minute_utc IS NOT NULL AND feed_type IS NOT NULL
    AND (stored_fetch_ts_utc IS DISTINCT FROM full_fetch_ts_utc
        OR stored_source_ts_utc IS DISTINCT FROM full_source_ts_utc)
