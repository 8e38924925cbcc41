WITH ${incremental_health_tables}
FROM health_3
