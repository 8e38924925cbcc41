-- Common table expressions: minute facts and sparse health as stored after each of the three model runs.
${incremental_fact_tables},
health_1 AS (WITH facts AS (FROM facts_1) FROM (${sparse_of_facts}), run_1),
health_2 AS (
    WITH stored_facts AS (FROM facts_2), stored_health AS (FROM health_1), run AS (FROM run_2)
    FROM (${merged_health})
),
health_3 AS (
    WITH stored_facts AS (FROM facts_3), stored_health AS (FROM health_2), run AS (FROM run_3)
    FROM (${merged_health})
)
