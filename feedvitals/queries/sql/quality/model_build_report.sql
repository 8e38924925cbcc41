WITH entities AS MATERIALIZED (${canonical_entities}),
facts AS MATERIALIZED (${facts_of_entities}),
health AS MATERIALIZED (${sparse_of_facts}),
moment AS (SELECT TIMESTAMP '2026-03-09 18:00:00')
SELECT * EXCLUDE rows_checked FROM (${checks_of_models})
