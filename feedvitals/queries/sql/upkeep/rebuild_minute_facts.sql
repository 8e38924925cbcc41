WITH ${rebuilt_fact_tables}
FROM facts_3
