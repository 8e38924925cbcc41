WITH polls AS MATERIALIZED (FROM (${poll_intervals}) LEFT JOIN feed_registry USING (feed_type))
SELECT feed_type, previous_fetch AS gap_start_utc, fetch_ts_utc AS gap_end_utc, interval_s AS gap_s,
    CASE WHEN collector_id IS NOT NULL THEN (
        SELECT count(*) FROM polls AS sibling
        WHERE sibling.collector_id = gap.collector_id AND sibling.feed_type <> gap.feed_type
            AND sibling.fetch_ts_utc > gap.previous_fetch AND sibling.fetch_ts_utc < gap.fetch_ts_utc
    ) END AS sibling_polls
FROM polls AS gap JOIN feed_thresholds USING (feed_type)
WHERE interval_s > max_ingestion_staleness_s
