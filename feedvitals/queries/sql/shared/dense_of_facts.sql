-- Reads `facts`, `grid` and `limits`.
WITH states AS (SELECT * EXCLUDE (carried) FROM (${asof_of_facts})),
measured AS (FROM (${measurements_of_states}) JOIN limits USING (feed_type))
SELECT * EXCLUDE (max_ingestion_staleness_s, max_source_staleness_s, max_ingestion_lag_s)
FROM (${grades_of_measured})
