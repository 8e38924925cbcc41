WITH hours AS (
    SELECT unnest(generate_series(TIMESTAMP '2026-03-07 19:00:00', TIMESTAMP '2026-03-09 18:00:00', INTERVAL 1 HOUR))
        AS evaluated_ts_utc
),
entities AS (FROM (${clocked_records}) JOIN hours ON load_ts_utc < evaluated_ts_utc)
FROM (${status_of_entities})
