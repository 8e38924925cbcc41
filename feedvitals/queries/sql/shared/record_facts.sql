WITH entities AS (${clocked_records})
FROM (${facts_of_entities})
