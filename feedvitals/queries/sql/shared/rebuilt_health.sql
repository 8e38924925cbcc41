-- Reads `facts` and the one-row `run`: the buckets that a rebuild inserts.
WITH grid AS (SELECT date_trunc('minute', run_time) AS grid_end, 5 AS width FROM run),
limits AS (${registered_limits})
SELECT *, (SELECT run_time FROM run) AS created_ts_utc FROM (${dense_of_facts})
