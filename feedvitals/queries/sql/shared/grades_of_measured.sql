-- Reads `measured`: the three measurements beside their limits.
WITH judged AS (
    SELECT *, list_position([
        seconds_since_last_fetch > max_ingestion_staleness_s,
        seconds_source_stale > max_source_staleness_s,
        seconds_ingestion_lag > max_ingestion_lag_s,
        true
    ], true) AS first_breach
    FROM measured
)
SELECT * EXCLUDE (first_breach),
    ['FAIL', 'FAIL', 'WARN', 'OK'][first_breach] AS health_status,
    ['pipeline_stale', 'source_stale', 'ingestion_lag_high', NULL][first_breach] AS primary_issue
FROM judged
