-- Reads `canonical` and the one-row `run`: the minute facts that a rebuild inserts.
WITH entities AS (
    FROM canonical JOIN run ON load_ts_utc < run_time
    WHERE fetch_ts_utc >= date_trunc('minute', run_time) - INTERVAL 48 HOUR
        AND fetch_ts_utc < date_trunc('minute', run_time)
)
SELECT *, (SELECT run_time FROM run) AS created_ts_utc FROM (${facts_of_entities})
