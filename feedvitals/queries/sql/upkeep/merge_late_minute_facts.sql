WITH entities AS (
    SELECT *,
        1 + (load_ts_utc >= TIMESTAMP '2026-03-07 18:03:30')::INT
            + (load_ts_utc >= TIMESTAMP '2026-03-08 18:03:30')::INT AS run
    FROM (${polled_records})
    WHERE source_header_ts_utc IS NOT NULL
),
runs AS (
    SELECT date_trunc('minute', fetch_ts_utc) AS minute_utc, feed_type, min(run) AS first_run, max(run) AS last_run
    FROM entities
    GROUP BY ALL
)
FROM (${facts_of_entities}) JOIN runs USING (minute_utc, feed_type)
