SELECT feed_type, fetch_ts_utc,
    max(source_header_ts_utc) AS source_header_ts_utc,
    min(epoch(fetch_ts_utc - source_header_ts_utc))::BIGINT AS lag_s,
    count(*) AS record_count, count(DISTINCT entity_id) AS entity_count, min(load_ts) AS first_load_ts
FROM (${polled_records})
GROUP BY ALL
