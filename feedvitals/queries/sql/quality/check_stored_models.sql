WITH ${incremental_health_tables}
FROM (
    WITH moment AS (SELECT TIMESTAMP '2026-03-07 18:03:30'), facts AS (FROM facts_1), health AS (FROM health_1)
    FROM (${checks_at_moment})
)
UNION ALL FROM (
    WITH moment AS (SELECT TIMESTAMP '2026-03-08 18:03:30'), facts AS (FROM facts_2), health AS (FROM health_2)
    FROM (${checks_at_moment})
)
UNION ALL FROM (
    WITH moment AS (SELECT TIMESTAMP '2026-03-09 12:00:00'), facts AS (FROM facts_2), health AS (FROM health_2)
    FROM (${checks_at_moment})
)
UNION ALL FROM (
    WITH moment AS (SELECT TIMESTAMP '2026-03-09 18:03:30'), facts AS (FROM facts_3), health AS (FROM health_3)
    FROM (${checks_at_moment})
)
