WITH facts AS (FROM (${record_facts}) WHERE feed_type IN (SELECT feed_type FROM feed_registry)),
grid AS (SELECT TIMESTAMP '2026-03-09 10:01:00' AS grid_end, 5 AS width)
FROM (${asof_of_facts})
