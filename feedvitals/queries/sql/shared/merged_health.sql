-- Reads `stored_facts`, `stored_health` and the one-row `run`: the health table after that run.
WITH facts AS (FROM stored_facts WHERE minute_utc > (SELECT ifnull(max(bucket_start_utc), 'epoch') FROM stored_health)),
fresh AS (FROM (${sparse_of_facts}), run)
FROM fresh
UNION ALL
FROM stored_health AS old
WHERE NOT EXISTS (
    FROM fresh
    WHERE fresh.bucket_start_utc = old.bucket_start_utc AND fresh.feed_type IS NOT DISTINCT FROM old.feed_type
)
