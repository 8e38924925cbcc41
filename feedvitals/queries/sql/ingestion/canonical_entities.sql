WITH lines AS (FROM raw_entities)
SELECT feed_type, entity_id,
    to_timestamp(epoch(fetch_ts_utc)) AS fetch_ts_tz, fetch_ts_utc,
    to_timestamp(epoch(source_header_ts_utc)) AS source_header_ts_tz, source_header_ts_utc,
    load_ts_utc, load_ts, filename, file_row_number, raw
FROM (${entities_of_lines})
