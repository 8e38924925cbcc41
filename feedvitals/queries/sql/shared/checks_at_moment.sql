-- Reads `canonical`, `facts`, `health` and the one-value `moment`.
WITH entities AS (FROM canonical WHERE load_ts_utc < (FROM moment))
SELECT (FROM moment) AS checked_ts_utc, * FROM (${checks_of_models})
