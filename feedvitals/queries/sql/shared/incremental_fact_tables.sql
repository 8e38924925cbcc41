-- Common table expressions: the minute facts as stored after each of the three model runs.
canonical AS MATERIALIZED (${canonical_entities}),
run_1 AS (SELECT TIMESTAMPTZ '2026-03-07 18:03:30+00' AS model_built_ts_utc, 'run1' AS dbt_invocation_id),
run_2 AS (SELECT TIMESTAMPTZ '2026-03-08 18:03:30+00' AS model_built_ts_utc, 'run2' AS dbt_invocation_id),
run_3 AS (SELECT TIMESTAMPTZ '2026-03-09 18:03:30+00' AS model_built_ts_utc, 'run3' AS dbt_invocation_id),
facts_1 AS (WITH run AS (FROM run_1) FROM (${facts_seen_by_run})),
facts_2 AS (
    WITH run AS (FROM run_2)
    FROM facts_1 UNION ALL
    FROM (${facts_seen_by_run}) WHERE minute_utc > (SELECT ifnull(max(minute_utc), 'epoch') FROM facts_1)
),
facts_3 AS (
    WITH run AS (FROM run_3)
    FROM facts_2 UNION ALL
    FROM (${facts_seen_by_run}) WHERE minute_utc > (SELECT ifnull(max(minute_utc), 'epoch') FROM facts_2)
)
