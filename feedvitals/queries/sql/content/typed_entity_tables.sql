WITH objects AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS object
    FROM (${polled_records})
),
messages AS (
    SELECT *, object -> key AS message, if(json_type(message -> list) = 'ARRAY', message -> list, '[]') AS items
    FROM objects, (
        VALUES ('vehicle_positions', 'vehicle', NULL),
            ('stop_updates', 'trip_update', 'stop_time_update'),
            ('alert_targets', 'alert', 'informed_entity')
    ) AS kinds (table_name, key, list)
    WHERE json_type(message) = 'OBJECT'
),
numbered AS (
    SELECT *, unnest(if(json_array_length(items) > 0, range(1, json_array_length(items)::INT + 1), [NULL])) AS item_no
    FROM messages
),
picked AS (
    SELECT *,
        items -> (item_no - 1) AS item,
        if(key = 'alert', NULL, message) AS journey,
        if(key = 'trip_update', item, NULL) AS stop,
        if(key = 'vehicle', message -> 'position', NULL) AS place
    FROM numbered
),
typed AS (
    SELECT *,
        [if(json_type(v) = 'VARCHAR', v ->> '$', NULL) FOR v IN [
            (journey -> '$.trip.trip_id'),
            if(key = 'alert', item -> 'route_id', journey -> '$.trip.route_id'),
            (journey -> '$.vehicle.id'),
            (item -> 'stop_id')
        ]] AS texts,
        [TRY_CAST(if(json_type(v) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), v, NULL) AS DOUBLE) FOR v IN [
            (place -> 'latitude'), (place -> 'longitude')
        ]] AS numbers,
        [TRY_CAST(if(json_type(v) IN ('BIGINT', 'UBIGINT'), v, NULL) AS BIGINT) FOR v IN [
            (stop -> 'stop_sequence'), (stop -> '$.arrival.delay')
        ]] AS integers,
        [TRY_CAST(if(regexp_full_match(v, '\d+'), v, NULL) AS BIGINT) FOR v IN [
            (journey ->> 'timestamp'), (stop ->> '$.arrival.time')
        ]] AS seconds
    FROM picked
)
SELECT table_name, feed_type, fetch_ts_utc, entity_id, item_no::INT AS item_no,
    texts[1] AS trip_id, texts[2] AS route_id, texts[3] AS vehicle_id, numbers[1] AS latitude, numbers[2] AS longitude,
    make_timestamp(if(seconds[1] <= 4102444799, seconds[1], NULL) * 1000000) AS entity_ts_utc,
    texts[4] AS stop_id,
    if(integers[1] BETWEEN 0 AND 4294967295, integers[1], NULL) AS stop_sequence,
    TRY_CAST(integers[2] AS INT)::BIGINT AS delay_s,
    make_timestamp(if(seconds[2] <= 4102444799, seconds[2], NULL) * 1000000) AS arrival_ts_utc
FROM typed
