WITH candidates AS (
    SELECT *, if(json_valid(payload), payload, NULL) ->> ['$.vehicle.timestamp', '$.trip_update.timestamp'] AS texts
    FROM (${polled_records})
),
ages AS (
    SELECT feed_type, date_trunc('hour', fetch_ts_utc) AS hour_utc,
        epoch(source_header_ts_utc)::BIGINT - [
            TRY_CAST(text AS BIGINT) FOR text IN texts
            IF regexp_full_match(text, '\d+') AND TRY_CAST(text AS BIGINT) <= 4102444799
        ][1] AS age
    FROM candidates
)
SELECT feed_type, hour_utc, count(*) AS record_count, count(*) FILTER (age > 300) AS stale_records,
    avg(age) AS avg_age_s, max(age) AS max_age_s
FROM ages
WHERE age IS NOT NULL
GROUP BY ALL
