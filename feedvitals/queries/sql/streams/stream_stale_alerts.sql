SELECT feed_type, fetch_ts_utc AS last_fetch_ts_utc,
    fetch_ts_utc + to_seconds(max_ingestion_staleness_s) AS opened_at_utc,
    lead(fetch_ts_utc) OVER (PARTITION BY feed_type ORDER BY fetch_ts_utc) AS closed_at_utc,
    epoch(coalesce(closed_at_utc, TIMESTAMP '2026-03-09 18:00:00') - fetch_ts_utc)::BIGINT AS silent_s
FROM (${poll_summary}) JOIN feed_thresholds USING (feed_type)
WHERE fetch_ts_utc <= TIMESTAMP '2026-03-09 18:00:00'
QUALIFY silent_s > max_ingestion_staleness_s
