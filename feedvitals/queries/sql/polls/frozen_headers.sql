WITH numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY feed_type ORDER BY fetch_ts_utc)
            - row_number() OVER (PARTITION BY feed_type, source_header_ts_utc ORDER BY fetch_ts_utc) AS island
    FROM (${poll_summary})
    WHERE source_header_ts_utc IS NOT NULL
)
SELECT feed_type, min(fetch_ts_utc) AS first_fetch_ts_utc, max(fetch_ts_utc) AS last_fetch_ts_utc, source_header_ts_utc,
    count(*) AS polls, epoch(last_fetch_ts_utc - first_fetch_ts_utc)::BIGINT AS frozen_s
FROM numbered
GROUP BY feed_type, source_header_ts_utc, island
HAVING frozen_s > 300
