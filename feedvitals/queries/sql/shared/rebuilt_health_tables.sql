-- Common table expressions: minute facts and dense health as stored after each of the three rebuilds.
${rebuilt_fact_tables},
health_1 AS (WITH run AS (FROM run_1), facts AS (FROM facts_1) FROM (${rebuilt_health})),
health_2 AS (
    WITH run AS (FROM run_2), facts AS (FROM facts_2)
    FROM health_1 WHERE bucket_start_utc < TIMESTAMP '2026-03-06 10:00:00' UNION ALL FROM (${rebuilt_health})
),
health_3 AS (
    WITH run AS (FROM run_3), facts AS (FROM facts_3)
    FROM health_2 WHERE bucket_start_utc < TIMESTAMP '2026-03-07 10:01:00' UNION ALL FROM (${rebuilt_health})
)
