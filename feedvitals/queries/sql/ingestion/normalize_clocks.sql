SELECT feed_type, entity_id, fetch_ts_utc, source_header_ts_utc, load_ts_utc FROM (${clocked_records})
