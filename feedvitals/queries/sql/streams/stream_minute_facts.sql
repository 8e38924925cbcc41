WITH entities AS (${timely_records})
FROM (${facts_of_entities})
