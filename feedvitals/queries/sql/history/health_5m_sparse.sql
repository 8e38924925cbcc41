WITH facts AS (${record_facts})
SELECT *, ${full_build_stamp} FROM (${sparse_of_facts})
