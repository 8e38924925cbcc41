WITH facts AS (${stream_minute_facts})
FROM (${sparse_of_facts})
