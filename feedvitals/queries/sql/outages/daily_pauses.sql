WITH RECURSIVE written AS (FROM poll_history),
polled AS MATERIALIZED (
    SELECT DISTINCT feed_type, floor(epoch(fetch_ts_utc) / 300)::BIGINT AS bucket
    FROM (${clocks_of_written})
    WHERE feed_type IS NOT NULL AND fetch_ts_utc IS NOT NULL
),
nearby AS (SELECT DISTINCT feed_type, unnest(range(bucket, bucket + 288)) AS bucket FROM polled),
seen AS (
    SELECT nearby.*, later.bucket - earlier.bucket - 1 AS gap
    FROM nearby
    ASOF JOIN polled AS earlier ON nearby.feed_type = earlier.feed_type AND nearby.bucket >= earlier.bucket
    ASOF JOIN polled AS later ON nearby.feed_type = later.feed_type AND nearby.bucket <= later.bucket
    WHERE gap < 288
),
paused AS MATERIALIZED (
    SELECT feed_type, ((bucket % 288 + 288) % 288 * 5)::INT AS slot
    FROM seen
    GROUP BY ALL
    HAVING count_if(gap >= 3) >= 3 AND 5 * count_if(gap >= 3) >= 3 * count(*)
),
walk (feed_type, exclude_from, reached, buckets) AS (
    SELECT feed_type, slot, slot, 0
    FROM paused AS opener
    WHERE (slot + 1435) % 1440 NOT IN (SELECT slot FROM paused WHERE feed_type = opener.feed_type)
    UNION ALL
    SELECT feed_type, exclude_from, (reached + 5) % 1440, buckets + 1
    FROM walk JOIN paused USING (feed_type)
    WHERE slot = reached
)
SELECT feed_type, exclude_from, arg_max(reached, buckets) AS exclude_to, max(buckets)::BIGINT AS bucket_count
FROM walk
GROUP BY ALL
HAVING max(buckets) >= 3
