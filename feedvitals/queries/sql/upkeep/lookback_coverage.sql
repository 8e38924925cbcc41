WITH scenarios AS (
    SELECT *, unnest([24, 48, 72]) AS lookback_hours FROM (${polled_records}) WHERE source_header_ts_utc IS NOT NULL
),
judged AS (
    SELECT *, list_bool_or([
        load_ts_utc < run AND fetch_ts_utc < run AND fetch_ts_utc >= run - to_hours(lookback_hours)
        FOR run IN [fetch_ts_utc::DATE + to_hours(10 + 24 * day) FOR day IN range(5)]
    ]) AS caught
    FROM scenarios
),
facts AS (
    SELECT lookback_hours, feed_type, NOT bool_or(caught) AS missing,
        max(fetch_ts_utc) FILTER (caught) < max(fetch_ts_utc)
            OR max(source_header_ts_utc) FILTER (caught) < max(source_header_ts_utc) AS outdated
    FROM judged
    GROUP BY lookback_hours, feed_type, date_trunc('minute', fetch_ts_utc)
)
SELECT lookback_hours, feed_type, count(*) AS minutes,
    count(*) FILTER (missing) AS missing_minutes, count(*) FILTER (outdated) AS outdated_minutes
FROM facts
GROUP BY ALL
