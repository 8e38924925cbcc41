WITH content AS MATERIALIZED (
    SELECT feed_type, fetch_ts_utc, entity_id, max(payload) AS payload, true AS present
    FROM (${polled_records}) WHERE entity_id IS NOT NULL GROUP BY ALL
),
polls AS MATERIALIZED (FROM (${poll_intervals}) WHERE previous_fetch IS NOT NULL),
earlier AS (
    SELECT polls.feed_type, polls.fetch_ts_utc, entity_id, payload AS old_payload, true AS was_present
    FROM polls JOIN content ON content.feed_type = polls.feed_type AND content.fetch_ts_utc = previous_fetch
),
compared AS (FROM content FULL JOIN earlier USING (feed_type, fetch_ts_utc, entity_id))
SELECT feed_type, fetch_ts_utc,
    count(present) FILTER (was_present IS NULL) AS added,
    count(was_present) FILTER (present IS NULL) AS removed,
    count(*) FILTER (present AND was_present AND payload IS DISTINCT FROM old_payload) AS changed,
    count(*) FILTER (present AND was_present AND payload IS NOT DISTINCT FROM old_payload) AS unchanged,
    coalesce(unchanged > 0 AND added + removed + changed = 0 AND source_header_ts_utc > previous_header, false) AS stuck
FROM polls LEFT JOIN compared USING (feed_type, fetch_ts_utc)
GROUP BY feed_type, fetch_ts_utc, source_header_ts_utc, previous_header
