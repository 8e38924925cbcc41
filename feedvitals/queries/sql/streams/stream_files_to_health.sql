WITH lines AS (${load_raw_files}),
entities AS (FROM (${entities_of_lines}) WHERE feed_type IS NOT NULL AND fetch_ts_utc IS NOT NULL),
facts AS (${facts_of_entities})
FROM (${sparse_of_facts})
