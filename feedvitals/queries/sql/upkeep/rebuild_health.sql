WITH ${rebuilt_health_tables}
FROM health_3
