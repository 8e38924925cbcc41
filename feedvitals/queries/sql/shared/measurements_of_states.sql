-- Reads `states`: both latest clocks for each bucket and feed.
SELECT *,
    epoch(bucket_end_utc - latest_fetch_ts_utc)::BIGINT AS seconds_since_last_fetch,
    epoch(bucket_end_utc - latest_source_ts_utc)::BIGINT AS seconds_source_stale,
    epoch(latest_fetch_ts_utc - latest_source_ts_utc)::BIGINT AS seconds_ingestion_lag
FROM states
