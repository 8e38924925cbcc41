WITH entities AS (SELECT *, TIMESTAMP '2026-03-09 18:00:00' AS evaluated_ts_utc FROM (${canonical_entities}))
FROM (${status_of_entities})
