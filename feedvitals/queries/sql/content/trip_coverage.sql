WITH entities AS (
    SELECT collector_id, date_trunc('hour', fetch_ts_utc) AS hour_utc, if(json_valid(payload), payload, NULL) AS entity
    FROM (${polled_records}) JOIN feed_registry USING (feed_type)
),
positions AS (
    SELECT DISTINCT collector_id, hour_utc, entity ->> '$.vehicle.trip.trip_id' AS trip_id, true AS positioned
    FROM entities WHERE json_type(entity, '$.vehicle.trip.trip_id') = 'VARCHAR'
),
updates AS (
    SELECT DISTINCT collector_id, hour_utc, entity ->> '$.trip_update.trip.trip_id' AS trip_id, true AS updated
    FROM entities WHERE json_type(entity, '$.trip_update.trip.trip_id') = 'VARCHAR'
)
SELECT collector_id, hour_utc,
    count(*) FILTER (positioned AND updated) AS matched_trips,
    count(*) FILTER (updated IS NULL) AS position_only,
    count(*) FILTER (positioned IS NULL) AS update_only
FROM positions FULL JOIN updates USING (collector_id, hour_utc, trip_id)
GROUP BY ALL
