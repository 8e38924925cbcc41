SELECT DISTINCT feed_type, fetch_ts_utc, source_header_ts_utc, entity_id, payload FROM (${timely_records})
