WITH sightings AS (
    SELECT feed_type, entity_id, fetch_ts_utc, max(payload) AS payload
    FROM (${polled_records})
    WHERE entity_id <> '' AND payload IS NOT NULL
    GROUP BY ALL
),
numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY feed_type, entity_id ORDER BY fetch_ts_utc)
            - row_number() OVER (PARTITION BY feed_type, entity_id, payload ORDER BY fetch_ts_utc) AS island
    FROM sightings
)
SELECT feed_type, entity_id, min(fetch_ts_utc) AS valid_from_utc,
    lead(min(fetch_ts_utc)) OVER (PARTITION BY feed_type, entity_id ORDER BY min(fetch_ts_utc)) AS valid_to_utc,
    max(fetch_ts_utc) AS last_seen_utc, count(*) AS sightings, payload
FROM numbered
GROUP BY feed_type, entity_id, payload, island
