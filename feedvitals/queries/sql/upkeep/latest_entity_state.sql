SELECT feed_type, entity_id, fetch_ts_utc, load_ts,
    coalesce((if(json_valid(payload), payload, NULL) -> '$.is_deleted')::VARCHAR = 'true', false) AS is_deleted,
    payload
FROM (${polled_records})
WHERE entity_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY feed_type, entity_id ORDER BY fetch_ts_utc DESC, load_ts DESC, payload DESC NULLS LAST
) = 1
