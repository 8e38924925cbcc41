WITH firsts AS (
    FROM landing_files
    WHERE suffix(object_key, '.jsonl')
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY landed_ts, body) = 1
),
split AS (
    SELECT object_key, landed_ts,
        unnest(string_split(body, chr(10))) AS line,
        generate_subscripts(string_split(body, chr(10)), 1) AS position
    FROM firsts
)
SELECT regexp_replace(line, '\r$', '') AS raw, landed_ts AS load_ts, object_key AS filename, position AS file_row_number
FROM split
WHERE trim(raw, ' ' || chr(9)) <> ''
