WITH written AS (FROM audit_records)
FROM (${clocks_of_written})
