WITH facts AS (${record_facts}),
grid AS (SELECT TIMESTAMP '2026-03-09 18:00:00' AS grid_end, 5 AS width),
limits AS (${registered_limits})
SELECT *, TIMESTAMP '2026-03-09 18:00:00' AS created_ts_utc FROM (${dense_of_facts})
