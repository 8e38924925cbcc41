WITH ${incremental_fact_tables}
FROM facts_3
