WITH RECURSIVE episodes AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY start_utc, feed_type) AS id, feed_type, start_utc, end_utc, collector_id,
        nullif(lower(regexp_extract(url, '://([^/]*)', 1)), '') AS host
    FROM (${outage_episodes}) JOIN feed_registry USING (feed_type)
),
links AS MATERIALIZED (
    SELECT a.id AS near, b.id AS far
    FROM episodes AS a JOIN episodes AS b ON abs(epoch(a.start_utc - b.start_utc)) <= 600
    WHERE a.collector_id = b.collector_id OR a.host = b.host
),
reach (id, reached) AS (
    SELECT id, id FROM episodes
    UNION SELECT id, far FROM reach JOIN links ON near = reached
),
members AS (FROM episodes JOIN (SELECT id, min(reached) AS first_id FROM reach GROUP BY id) USING (id))
SELECT members.feed_type, members.start_utc, opener.start_utc AS incident_start_utc, opener.feed_type AS incident_feed,
    max(members.end_utc) OVER (PARTITION BY first_id) AS incident_end_utc,
    count(DISTINCT members.feed_type) OVER (PARTITION BY first_id) AS incident_feeds
FROM members JOIN episodes AS opener ON opener.id = first_id
