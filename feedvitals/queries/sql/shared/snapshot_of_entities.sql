-- Reads `entities`, each with the `evaluated_ts_utc` for which it counts.
SELECT feed_type,
    max(fetch_ts_utc) AS latest_fetch_ts_utc,
    epoch(evaluated_ts_utc - latest_fetch_ts_utc)::BIGINT AS seconds_since_last_fetch,
    max(source_header_ts_utc) AS latest_source_ts_utc,
    epoch(evaluated_ts_utc - latest_source_ts_utc)::BIGINT AS seconds_source_stale,
    epoch(max(fetch_ts_utc) FILTER (source_header_ts_utc IS NOT NULL) - latest_source_ts_utc)::BIGINT
        AS seconds_ingestion_lag,
    evaluated_ts_utc
FROM entities
GROUP BY feed_type, evaluated_ts_utc
