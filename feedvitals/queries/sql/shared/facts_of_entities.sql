-- Reads `entities`.
SELECT date_trunc('minute', fetch_ts_utc) AS minute_utc, feed_type,
    max(fetch_ts_utc) AS latest_fetch_ts_utc,
    max(source_header_ts_utc) AS latest_source_ts_utc,
    epoch(latest_fetch_ts_utc - latest_source_ts_utc)::BIGINT AS seconds_ingestion_lag
FROM entities
WHERE source_header_ts_utc IS NOT NULL
GROUP BY minute_utc, feed_type
