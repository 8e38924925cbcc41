SELECT *, ${full_build_stamp} FROM (${record_facts})
