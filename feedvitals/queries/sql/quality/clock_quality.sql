SELECT feed_type,
    count(*) AS record_count,
    count(*) FILTER (fetch_ts_utc IS NULL) AS no_fetch_time,
    count(*) FILTER (source_header_ts IS NULL) AS header_missing,
    count(source_header_ts) FILTER (source_header_ts_utc IS NULL) AS header_unreadable,
    count(*) FILTER (source_header_ts_utc > fetch_ts_utc) AS header_ahead,
    max(epoch(source_header_ts_utc - fetch_ts_utc)::BIGINT) FILTER (source_header_ts_utc > fetch_ts_utc) AS max_ahead_s,
    avg((fetch_ts_utc IS NOT NULL AND source_header_ts_utc IS NOT NULL)::INT) AS usable_share
FROM (${clocked_records})
GROUP BY feed_type
