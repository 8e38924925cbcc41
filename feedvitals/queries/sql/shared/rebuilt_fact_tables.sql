-- Common table expressions: the minute facts as stored after each of the three rebuilds.
canonical AS MATERIALIZED (${canonical_entities}),
run_1 AS (SELECT TIMESTAMP '2026-03-07 10:00:00' AS run_time),
run_2 AS (SELECT TIMESTAMP '2026-03-08 10:00:04' AS run_time),
run_3 AS (SELECT TIMESTAMP '2026-03-09 10:01:37' AS run_time),
facts_1 AS (WITH run AS (FROM run_1) FROM (${rebuilt_facts})),
facts_2 AS (
    WITH run AS (FROM run_2)
    FROM facts_1 WHERE minute_utc < TIMESTAMP '2026-03-06 10:00:00' UNION ALL FROM (${rebuilt_facts})
),
facts_3 AS (
    WITH run AS (FROM run_3)
    FROM facts_2 WHERE minute_utc < TIMESTAMP '2026-03-07 10:01:00' UNION ALL FROM (${rebuilt_facts})
)
