WITH facts AS (${record_facts})
FROM (${buckets_of_facts})
