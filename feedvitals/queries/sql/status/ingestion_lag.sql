WITH latest AS (SELECT feed_type, max(COLUMNS('^latest_')) FROM (${record_facts}) GROUP BY feed_type)
SELECT *, epoch(latest_fetch_ts_utc - latest_source_ts_utc)::BIGINT AS seconds_ingestion_lag FROM latest
